"""The reusable DataFrame shapes on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions import columns as C
from shelfwise.operators import (
    join_rate_totals,
    not_in,
    sum_quantities,
    top_k,
    top_k_with_ties,
)
from shelfwise.operators.joins import salted_join
from shelfwise.operators.ranking import merge_names
from shelfwise.sources.tables import SalesTables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,), (3,)], "k int")
    right = spark.createDataFrame([(2,), (4,)], "k int")
    assert _bag(not_in(left, right, "k")) == Counter({(1,): 1, (3,): 1})
    with_null = spark.createDataFrame([(2,), (None,)], "k int")
    assert not_in(left, with_null, "k").count() == 0
    empty = spark.createDataFrame([], "k int")
    assert _bag(not_in(left, empty, "k")) == Counter({(1,): 1, (2,): 1, (None,): 1, (3,): 1})


def test_rate_totals_equal_the_row_level_join(spark):
    # repeated rate rows count once per pair; a NULL rate adds nothing
    sales = spark.createDataFrame(
        [("A", 2020, 3), ("A", 2020, 4), ("A", 2021, None), ("B", 2020, 5), ("C", 2020, 1)],
        "product_code string, fiscal_year int, sold_quantity int",
    )
    price = spark.createDataFrame(
        [("A", 2020, Decimal("1.5")), ("A", 2020, Decimal("1.5")), ("A", 2021, Decimal("2")), ("B", 2020, None)],
        "product_code string, fiscal_year int, gross_price decimal(15,4)",
    )
    row_level = (
        sales.join(price, ["product_code", "fiscal_year"])
        .groupBy("product_code")
        .agg(F.sum(C.line_amount("sold_quantity", "gross_price")).alias("rev"))
    )
    per_key = sum_quantities(sales, ["product_code", "fiscal_year"])
    totals = join_rate_totals(per_key, price, {"product_code": "product_code", "fiscal_year": "fiscal_year"}, "gross_price", "g")
    factored = totals.groupBy("product_code").agg(F.sum(F.col("qty") * F.col("g_sum")).alias("rev"))
    assert _bag(factored) == _bag(row_level)


def test_top_k_with_ties_keeps_every_tied_row(spark):
    df = spark.createDataFrame(
        [("x", 10), ("y", 10), ("z", 7), ("w", 3), ("v", None)], "name string, units int"
    )
    got = top_k_with_ties(df, [F.col("units").desc()], 1, "rnk")
    assert sorted(r.name for r in got.collect()) == ["x", "y"]
    assert [r.name for r in top_k(df, [F.col("units").desc(), F.col("name")], 2).collect()] == ["x", "y"]


def test_top_k_with_ties_per_group(spark):
    df = spark.createDataFrame(
        [("g1", "a", 5), ("g1", "b", 5), ("g1", "c", 1), ("g2", "d", 2), ("g2", "e", 9)], "g string, n string, u int"
    )
    got = top_k_with_ties(df, [F.col("u").desc()], 1, "rnk", partition=["g"])
    assert sorted((r.g, r.n) for r in got.collect()) == [("g1", "a"), ("g1", "b"), ("g2", "e")]


def test_merge_names_ignores_case_and_accents(spark):
    df = spark.createDataFrame(
        [("Électro Hub", 2), ("ELECTRO HUB", 3), ("electro hub", 1), ("Other", 4)], "name string, n int"
    )
    got = {r.name.casefold(): r.n for r in merge_names(df, ["name"], [F.sum("n").alias("n")]).collect()}
    assert sorted(got.values()) == [4, 6]


def test_fiscal_calendar_runs_september_to_august(spark):
    days = [dt.date(2019, 9, 1), dt.date(2019, 12, 15), dt.date(2020, 3, 1), dt.date(2020, 6, 30), dt.date(2020, 8, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select(C.fiscal_year_of("d").alias("fy"), C.fiscal_quarter_of("d").alias("q")).collect()
    assert [(r.fy, r.q) for r in out] == [(2020, "Q1"), (2020, "Q2"), (2020, "Q3"), (2020, "Q4"), (2020, "Q4")]


def test_ratios_are_exact_and_null_safe(spark):
    df = spark.createDataFrame(
        [(Decimal("3"), Decimal("2")), (Decimal("1"), Decimal("0")), (None, Decimal("1")), (Decimal("1"), Decimal("3"))],
        "new decimal(20,4), old decimal(20,4)",
    )
    out = df.select(C.percent_change("new", "old").alias("pct")).collect()
    assert [r.pct for r in out] == [Decimal("50.00"), None, None, Decimal("-66.67")]


def test_hex_ids_reject_mangled_numbers(spark):
    # made-up ids for the test: clean, mangled into a number, too long, empty
    df = spark.createDataFrame([("00ab12cd34",), ("4.07E+31",), ("00ab12cd34ff",), ("",), (None,)], "id string")
    out = [r.ok for r in df.select(C.is_hex_id("id").alias("ok")).collect()]
    assert out == [True, False, False, False, None]


def test_table_bundle_reads_only_the_tables_it_is_asked_for(spark, small_dir, tmp_path):
    # a folder holding only the product table: reports on it still run
    only = tmp_path / "only_product"
    spark.read.parquet(f"{small_dir}/dim_product.parquet").write.parquet(str(only / "dim_product.parquet"))
    t = SalesTables.read(spark, str(only))
    assert t.product.count() == spark.read.parquet(f"{small_dir}/dim_product.parquet").count()
    given = SalesTables(product=t.product)
    assert given.product is t.product
    try:
        given.sales
    except AttributeError:
        pass
    else:
        raise AssertionError("a table that was not given must not be read")
