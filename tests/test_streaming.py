"""Streaming jobs stopped and started again over files that arrive in parts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from shelfwise.sources import schemas as S
from shelfwise.streaming import jobs as J

SALES_DDL = "date date, product_code string, customer_code bigint, sold_quantity int, fiscal_year int"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SALES_DDL).select(*[F.col(f.name).cast(f.dataType) for f in S.FACT_SALES_MONTHLY])


def _drop(spark, df, folder, name):
    """Land ``df`` as one Parquet file ``name.parquet`` directly in ``folder``.

    Spark writes a folder of part files; the single part file is copied into
    the watched folder, the way an upstream system drops a finished file.
    """
    stage = os.path.join(os.path.dirname(folder), "stage", name)
    df.coalesce(1).write.parquet(stage)
    (part,) = [f for f in os.listdir(stage) if f.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(os.path.join(stage, part), os.path.join(folder, f"{name}.parquet"))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _batches(spark):
    import datetime as dt

    d1, d2, d3 = dt.date(2019, 9, 1), dt.date(2019, 10, 1), dt.date(2021, 8, 1)
    first = [(d1, "A1", 1, 5, 2020), (d1, "A1", 1, 5, 2020), (d2, None, 2, -1, 2020)]
    # the second file repeats a row of the first and brings a late row for an earlier month
    second = [(d1, "A1", 1, 5, 2020), (d3, "A2", 3, 7, 2021), (d1, "A3", None, 2, None)]
    return _rows(spark, first), _rows(spark, second)


def test_sales_load_restart_loses_and_repeats_nothing(spark):
    run = tempfile.mkdtemp(prefix="stream-load-")
    inbox, tables, ck = (os.path.join(run, p) for p in ("inbox", "tables", "ck"))
    first, second = _batches(spark)
    _drop(spark, first, inbox, "part1")
    spark.sql("DROP TABLE IF EXISTS sales.load_test")
    J.start_sales_load(spark, inbox, table="load_test", root=tables, checkpoint=ck).awaitTermination()
    _drop(spark, second, inbox, "part2")
    out = J.run_to_end(
        J.start_sales_load(spark, inbox, table="load_test", root=tables, checkpoint=ck), spark, "sales", "load_test"
    )
    assert _bag(out.select(*first.columns)) == _bag(first.unionByName(second))


def test_monthly_units_include_late_rows(spark):
    run = tempfile.mkdtemp(prefix="stream-month-")
    inbox, tables, ck = (os.path.join(run, p) for p in ("inbox", "tables", "ck"))
    first, second = _batches(spark)
    _drop(spark, first, inbox, "part1")
    J.start_monthly_units(spark, inbox, table="month_test", root=tables, checkpoint=ck).awaitTermination()
    _drop(spark, second, inbox, "part2")
    out = J.run_to_end(
        J.start_monthly_units(spark, inbox, table="month_test", root=tables, checkpoint=ck), spark, "sales", "month_test"
    )
    got = {r.month: r.total_units_sold for r in out.collect()}
    assert got == {"2019-09": 17, "2019-10": -1, "2021-08": 7}


def test_dedup_recognises_copies_in_later_files(spark):
    run = tempfile.mkdtemp(prefix="stream-dedup-")
    inbox, tables, ck = (os.path.join(run, p) for p in ("inbox", "tables", "ck"))
    first, second = _batches(spark)
    _drop(spark, first, inbox, "part1")
    J.start_sales_dedup(spark, inbox, table="dedup_test", root=tables, checkpoint=ck).awaitTermination()
    _drop(spark, second, inbox, "part2")
    out = J.run_to_end(
        J.start_sales_dedup(spark, inbox, table="dedup_test", root=tables, checkpoint=ck), spark, "sales", "dedup_test"
    )
    assert _bag(out.select(*first.columns)) == _bag(first.unionByName(second).distinct())
