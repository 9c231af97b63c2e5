"""Months in which a market sold far more or less than its size and the season explain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start, units
from shelfwise.operators.pricing import sum_quantities
from shelfwise.plans.quality import SPAN_END, SPAN_START
from shelfwise.session import tune
from shelfwise.sources.tables import SalesTables


def unusual_months(t: SalesTables, start: dt.date = SPAN_START, end: dt.date = SPAN_END, factor: float = 6) -> DataFrame:
    """(market, month, units, expected_units, unusual) for each month from ``start`` to ``end``.

    A market's level is the median of its months, a month's season the median
    over the markets of units by level, and both together what to expect.  A
    month is unusual if it is off by more than ``factor`` times the market's
    median deviation, and by more than one unit.  Medians let a few wrong
    months neither hide themselves nor mark others.  Markets of level 0 are left out.
    """
    sold = t.sales.where((F.col("sold_quantity") > 0) & F.col("date").between(F.lit(start), F.lit(end)))
    monthly = sum_quantities(sold.withColumn("month", month_start("date")), ["customer_code", "month"])
    by_market = monthly.join(t.customer.select("customer_code", "market"), "customer_code").groupBy("market", "month").agg(F.sum("qty").alias("units"))
    # From here on there is one row per market and month.
    known = by_market.groupBy("market").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("known"))
    months = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH")))
    filled = known.withColumn("month", months).select("market", "month", F.coalesce(F.try_element_at("known", "month"), F.lit(0).cast("long")).alias("units"))
    market, month = Window.partitionBy("market"), Window.partitionBy("month")
    levelled = filled.withColumn("level", F.median("units").over(market)).where("level > 0")
    expected = levelled.withColumn("expected_units", F.col("level") * F.median(F.col("units") / F.col("level")).over(month))
    off = F.abs(F.col("units") - F.col("expected_units"))
    judged = expected.withColumn("off", off).withColumn("spread", F.median("off").over(market))
    return judged.select("market", "month", "units", "expected_units", ((F.col("off") > factor * F.col("spread")) & (F.col("off") > 1)).alias("unusual"))


def market_unusual_months(spark: SparkSession, root: str) -> DataFrame:
    """Unusual months of all markets in ``root``."""
    return unusual_months(SalesTables.read(tune(spark), root))


# What the report returns, in DuckDB's SQL.
MARKET_UNUSUAL_MONTHS_SQL = """
WITH s AS (
  SELECT c.market, date_trunc('month', f.date)::DATE AS month, sum(f.sold_quantity) AS units
  FROM fact_sales_monthly f JOIN dim_customer c USING (customer_code)
  WHERE f.sold_quantity > 0 AND f.date BETWEEN DATE '2019-09-01' AND DATE '2021-08-31' GROUP BY 1, 2),
m AS (SELECT unnest(generate_series(DATE '2019-09-01', DATE '2021-08-01', INTERVAL 1 MONTH))::DATE AS month),
u AS (
  SELECT k.market, m.month, coalesce(s.units, 0)::BIGINT AS units
  FROM (SELECT DISTINCT market FROM s) k CROSS JOIN m LEFT JOIN s ON s.market IS NOT DISTINCT FROM k.market AND s.month = m.month),
l AS (SELECT *, median(units) OVER (PARTITION BY market) AS level FROM u QUALIFY level > 0),
e AS (SELECT *, level * median(units / level) OVER (PARTITION BY month) AS expected_units FROM l),
d AS (SELECT *, median(abs(units - expected_units)) OVER (PARTITION BY market) AS spread FROM e)
SELECT market, month, units, expected_units, abs(units - expected_units) > 6 * spread AND abs(units - expected_units) > 1 AS unusual FROM d
"""
