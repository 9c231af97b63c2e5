"""Units that stores will sell during planned campaigns, from the response to earlier ones.

How much a promotion multiplies a week's units depends on its type far more
than on the store, the product or the season.  So what is learned is one ratio
per type, kept as a small table that later plans are forecast with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import tune
from shelfwise.sources.tables import PromotionTables, default_table_root, replace_table

FIRST_PLANNED = dt.date(2024, 1, 1)
RESPONSE = "promo_response"


def learn_response(events: DataFrame) -> DataFrame:
    """(promo_type, all_types, ratio): units during a campaign over those of the week before, for each type and for all.

    The ratio is the median over ``events``, which keeps the sum of absolute
    errors low and single odd events without weight.  Events without units
    before or during the campaign tell nothing.
    """
    ratio = F.try_divide(F.col("quantity_sold_after_promo"), F.col("quantity_sold_before_promo"))
    known = events.where(F.col("quantity_sold_before_promo") > 0).select("promo_type", ratio.alias("ratio")).where("ratio IS NOT NULL")
    middle = F.percentile_approx("ratio", 0.5, 10_000).alias("ratio")
    by_type = known.groupBy("promo_type").agg(middle).select("promo_type", F.lit(False).alias("all_types"), "ratio")
    overall = known.agg(middle).where("ratio IS NOT NULL").select(F.lit(None).cast("string").alias("promo_type"), F.lit(True).alias("all_types"), "ratio")
    return by_type.unionByName(overall)


def forecast_events(planned: DataFrame, response: DataFrame) -> DataFrame:
    """``planned`` events with ``forecast_units``, from what ``learn_response`` found.

    A type never seen before responds like all together, and without any
    earlier event units stay as they were.  Events without units before the
    campaign get 0.
    """
    of_type = response.where("NOT all_types").select(F.col("promo_type").alias("_type"), F.col("ratio").alias("_ratio"))
    overall = response.where("all_types").agg(F.coalesce(F.max("ratio"), F.lit(1.0))).first()[0]
    base = F.greatest(F.coalesce("quantity_sold_before_promo", F.lit(0)), F.lit(0))
    joined = planned.join(of_type, F.col("promo_type").eqNullSafe(F.col("_type")), "left")
    return joined.withColumn("forecast_units", base * F.coalesce("_ratio", F.lit(overall))).drop("_type", "_ratio")


def promo_units_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Learn the response from the campaigns in ``root`` before 2024, save it as table ``promo_response``, forecast the others."""
    tables = PromotionTables.read(tune(spark), root)
    planned = F.col("start_date") >= F.lit(FIRST_PLANNED)
    of = lambda campaigns: tables.events.join(tables.campaigns.where(campaigns).select("campaign_id"), "campaign_id", "left_semi")
    response = replace_table(learn_response(of(~planned)), RESPONSE, "retail_events", default_table_root(spark))
    columns = ["event_id", "store_id", "campaign_id", "product_code", "promo_type", "quantity_sold_before_promo", "quantity_sold_after_promo"]
    return forecast_events(of(planned).select(*columns), response)
