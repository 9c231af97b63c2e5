"""Monthly units per product, forecast for all products at once.

A product's level is its mean over the last six months.  The season comes from
all products together, since most have less than two years of sales: how a
calendar month compared, a year ago, with the months that led up to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start, units
from shelfwise.session import new_run_dir, tune
from shelfwise.sources.tables import SalesTables, default_table_root, replace_table

MONTHS = 6
FIRST_SALES = dt.date(2019, 9, 1)
HELD_BACK = dt.date(2021, 3, 1)
NEXT = dt.date(2021, 9, 1)


def monthly_units(sales: DataFrame) -> DataFrame:
    """(product_code, month, units): NULL quantities count as 0; sales without a date or product don't count."""
    dated = sales.where("date IS NOT NULL AND product_code IS NOT NULL")
    return dated.groupBy("product_code", month_start("date").alias("month")).agg(F.coalesce(F.sum(units()), F.lit(0)).alias("units"))


def forecast_demand(monthly: DataFrame, start: dt.date, first: dt.date = FIRST_SALES) -> DataFrame:
    """(product_code, month, forecast_units) for the ``MONTHS`` months from ``start`` on.

    Learned only from ``monthly_units`` from ``first`` to before ``start``; every
    product sold in that time is forecast.  The season of a month is all
    products' units in the same month a year before, divided by their monthly
    mean in the six months before ``start``, also a year before.  Without sales
    to tell, there is no season.  A forecast is never below 0.
    """
    begin = F.lit(start)
    known = monthly.where((F.col("month") >= F.lit(first)) & (F.col("month") < begin))
    recent = F.sum(F.when(F.col("month") >= F.add_months(begin, -MONTHS), F.col("units")))
    level = known.groupBy("product_code").agg((F.coalesce(recent, F.lit(0)) / MONTHS).alias("level"))
    # At most twelve months, one row each.
    last_year = known.groupBy("month").agg(F.sum("units").alias("units")).where((F.col("month") >= F.add_months(begin, -12 - MONTHS)) & (F.col("month") < F.add_months(begin, MONTHS - 12)))
    total = {r.month: r.units for r in last_year.collect()}
    months = [dt.date(start.year + (start.month - 1 + k) // 12, (start.month - 1 + k) % 12 + 1, 1) for k in range(MONTHS)]
    year_before = lambda day: day.replace(year=day.year - 1)
    usual = sum(n for month, n in total.items() if month < year_before(start)) / MONTHS
    season = [max(total.get(year_before(m), usual), 0) / usual if usual > 0 else 1.0 for m in months]
    ahead = F.explode(F.array(*[F.struct(F.lit(m).alias("month"), F.lit(float(s)).alias("season")) for m, s in zip(months, season)]))
    return level.withColumn("ahead", ahead).select("product_code", "ahead.month", F.greatest(F.col("level") * F.col("ahead.season"), F.lit(0.0)).alias("forecast_units"))


def held_back_forecast(monthly: DataFrame, start: dt.date = HELD_BACK) -> DataFrame:
    """(product_code, month, actual_units, forecast_units): what would have been forecast at ``start``, and what was sold."""
    forecast = forecast_demand(monthly, start)
    actual = F.coalesce("units", F.lit(0).cast("long")).alias("actual_units")
    return forecast.join(monthly, ["product_code", "month"], "left").select("product_code", "month", actual, "forecast_units")


def write_demand_forecast(monthly: DataFrame, database: str = "sales", root: str | None = None) -> DataFrame:
    """Write the forecast from September 2021 on as table ``demand_forecast``, replacing an earlier copy."""
    return replace_table(forecast_demand(monthly, NEXT), "demand_forecast", database, root or default_table_root(monthly.sparkSession))


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the demand for the products in ``root``; returns the accuracy on six months held back.

    The sales are summed to months once and written.
    """
    path = new_run_dir(tune(spark), "monthly-units")
    monthly_units(SalesTables.read(spark, root).sales).write.parquet(path)
    monthly = spark.read.parquet(path)
    write_demand_forecast(monthly)
    return held_back_forecast(monthly)
