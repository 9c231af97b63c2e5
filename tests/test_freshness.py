"""Views, snapshots, streams and loads over tables that grow or change shape; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.joins import salted_join
from shelfwise.plans import jobs, report_views, sales_questions
from shelfwise.plans import writes as W
from shelfwise.sources import schemas as S
from shelfwise.sources.tables import PromotionTables, SalesTables, load_typed, snapshot_table


def _frame(spark, name, rows):
    schema = {**S.SALES_SCHEMAS, **S.PROMOTION_SCHEMAS}[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


SALE = {"date": dt.date(2020, 9, 1), "product_code": "A1", "customer_code": 10000001, "sold_quantity": 2, "fiscal_year": 2021}


@pytest.fixture
def root(spark, tmp_path):
    tables = {
        "dim_customer": [{"customer_code": 10000001, "customer": "Shop", "market": "India", "region": "APAC"}],
        "dim_product": [{"product_code": "A1", "product": "Mouse"}],
        "fact_gross_price": [{"product_code": "A1", "fiscal_year": 2021, "gross_price": Decimal("1.5")}],
        "fact_sales_monthly": [SALE],
        "dim_products": [{"product_code": "P1", "product_name": "Lamp"}],
        "dim_campaigns": [{"campaign_id": "C1", "campaign_name": "Spring"}],
        "fact_events": [{"event_id": "1", "product_code": "P1", "campaign_id": "C1", "base_price": 10, "quantity_sold_before_promo": 1, "quantity_sold_after_promo": 3}],
    }
    for name, rows in tables.items():
        _frame(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def _add(spark, root, name, row):
    _frame(spark, name, [row]).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_views_show_added_rows_and_a_snapshot_does_not(spark, root):
    revenue = jobs.monthly_product_revenue(spark, root)
    jobs.customer_sales_region(spark, root)
    jobs.product_campaign_summary(spark, root)
    snapshot_table(revenue, "frozen_revenue")
    _add(spark, root, "fact_sales_monthly", SALE)
    _add(spark, root, "fact_events", {"event_id": "2", "product_code": "P1", "campaign_id": "C1", "base_price": 10, "quantity_sold_before_promo": 0, "quantity_sold_after_promo": 1})
    assert [r.revenue for r in spark.table("monthly_product_revenue").collect()] == [Decimal("6.0000")]
    assert [r.revenue for r in spark.table("frozen_revenue").collect()] == [Decimal("3.0000")]
    assert spark.table("customer_sales_region").count() == 2
    assert tuple(spark.table("product_campaign_summary").first()) == ("Lamp", "Spring", 1, 4, 3, Decimal("40.00"))


def test_permanent_views_are_read_by_new_sessions_and_replaced_by_reruns(spark, root):
    for _ in range(2):
        rows = {r.view_name: (r.row_count, r.total) for r in report_views.permanent_report_views(spark, root).collect()}
    assert rows == {"monthly_product_revenue": (1, Decimal("3.0000")), "customer_sales_region": (1, Decimal("2.0000")), "vw_product_campaign_summary": (1, Decimal("30.0000"))}
    _add(spark, root, "fact_sales_monthly", SALE)
    assert spark.newSession().table("reports.customer_sales_region").count() == 2


def test_streams_read_every_file_of_a_folder_table(spark, root):
    _add(spark, root, "fact_sales_monthly", SALE)
    assert jobs.incremental_sales_load(spark, root).count() == 2
    assert [r.total_units_sold for r in jobs.streaming_monthly_units(spark, root).collect()] == [4]
    assert [r.uplift for r in jobs.streaming_campaign_uplift(spark, root).collect()] == [2]
    assert jobs.streaming_sales_dedup(spark, root).count() == 1
    shared = spark.conf.get("spark.checkpoint.dir")
    assert glob.glob(os.path.join(shared, "stream-fact_sales_distinct-*", "checkpoint", "state", "**", "*.zip"), recursive=True)


def test_a_missing_declared_column_stops_the_load(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(1).select(F.col("id").alias("customer_code"), F.lit("x").alias("Name")).write.parquet(path)
    with pytest.raises(ValueError, match="customer"):
        load_typed(spark, path, S.SALES_SCHEMAS["dim_customer"])


def test_text_deliveries_load_like_parquet(spark, tmp_path):
    sales = _frame(spark, "fact_sales_monthly", [SALE, {**SALE, "sold_quantity": None}])
    turned = sales.select(*reversed(sales.columns))
    turned.write.option("header", "true").csv(str(tmp_path / "csv"))
    turned.write.json(str(tmp_path / "json"))
    schema = S.SALES_SCHEMAS["fact_sales_monthly"]
    for loaded in (load_typed(spark, str(tmp_path / "csv"), schema, format="csv", header="true"), load_typed(spark, str(tmp_path / "json"), schema, format="json")):
        assert loaded.dtypes == sales.dtypes
        assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, sales.collect()), key=repr)


def test_an_empty_campaign_id_stays_empty(spark, root):
    _add(spark, root, "fact_events", {"event_id": "2", "product_code": "P1", "campaign_id": ""})
    frames = PromotionTables.read(spark, root)
    stores = _frame(spark, "dim_stores", [{"store_id": "S1", "city": "Pune"}])
    out = W.events_enriched_write(spark, PromotionTables(events=frames.events, campaigns=frames.campaigns, products=frames.products, stores=stores))
    assert sorted(r.campaign_id for r in out.collect()) == ["", "C1"]


def test_discounts_are_compared_with_the_unrounded_mean(spark):
    rate = lambda code, pct: {"customer_code": code, "fiscal_year": 2021, "pre_invoice_discount_pct": Decimal(pct)}
    discount = _frame(spark, "fact_pre_invoice_deductions", [rate(10000001, "0.2000")]).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(29999)))).drop("n")
    discount = discount.unionByName(_frame(spark, "fact_pre_invoice_deductions", [rate(10000002, "0.1999")]))
    customer = _frame(spark, "dim_customer", [{"customer_code": 10000001, "customer": "Shop", "market": "India"}])
    assert sales_questions.top_discount_customers(SalesTables(customer=customer, discount=discount)).count() == 5


def test_salted_join_is_the_plain_left_join_and_spreads_one_key(spark):
    fact = spark.range(4000).select(F.when(F.col("id") % 10 > 3, 7).when(F.col("id") % 10 > 0, F.col("id") % 5).alias("k"), "id")
    dim = spark.createDataFrame([(7, "a"), (1, "b"), (1, "c"), (None, "d")], "k long, v string")
    joined = salted_join(fact, dim, ["k"], ["id"])
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, fact.join(dim, "k", "left").collect()), key=repr)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
