"""What must stay small when the sales grow: rows of one task, and how often the sales are shuffled."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.filled_rates import fill_rates
from shelfwise.plans.revenue_drivers import revenue_drivers
from shelfwise.plans.writes import enrich_sales, tag_sales
from shelfwise.session import tune
from shelfwise.sources.tables import SalesTables


@pytest.fixture
def plain_session(spark):
    """A session in which no table is small enough to be sent to every task."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def sales_shuffles(df) -> list[str]:
    """The columns of each shuffle that moves single sales."""
    plan = df._explain_string(mode="formatted") if hasattr(df, "_explain_string") else df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    found = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    return [columns for columns in found if "sold_quantity" in columns]


def test_a_task_reads_few_megabytes_of_a_large_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.range(4_000_000, numPartitions=1).select(F.xxhash64("id").alias("x")).write.option("parquet.block.size", 4 << 20).parquet(str(tmp_path / "t"))
    assert tune(session).read.parquet(str(tmp_path / "t")).rdd.getNumPartitions() >= 4


def test_grouped_rows_are_spread_over_more_tasks_when_they_grow(spark):
    session = spark.newSession()
    for key, value in {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB"}.items():
        session.conf.set(key, value)
    parts = [tune(session).range(n).groupBy(F.xxhash64("id")).count().rdd.getNumPartitions() for n in (50_000, 400_000)]
    assert parts[1] >= 4 * parts[0] > 0


def test_changes_of_revenue_shuffle_single_sales_once(plain_session, small_dir):
    assert len(sales_shuffles(revenue_drivers(SalesTables.read(plain_session, small_dir)))) == 1


def test_enriched_sales_are_shuffled_once_for_accounts_and_once_for_products(plain_session, small_dir):
    assert len(sales_shuffles(enrich_sales(SalesTables.read(plain_session, small_dir)))) == 2


def test_filled_sales_move_with_one_rate_and_not_with_lists_of_them(plain_session, small_dir):
    moved = sales_shuffles(fill_rates(SalesTables.read(plain_session, small_dir)))
    assert len(moved) == 2 and not any("prices" in columns or "costs" in columns for columns in moved)


def test_tagged_sales_are_grouped_where_they_were_joined(plain_session, small_dir):
    assert len(sales_shuffles(tag_sales(SalesTables.read(plain_session, small_dir)))) == 1
