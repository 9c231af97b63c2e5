"""Promotion figures built from till receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import tune
from shelfwise.sources.schemas import STORE_RECEIPTS
from shelfwise.sources.tables import PromotionTables, default_table_root, load_typed, replace_table, table_path

DAYS_BEFORE = 7
SALE = [c for c in STORE_RECEIPTS.names if c != "received_at"]


def campaign_events(receipts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Units and revenue per store, campaign and product in the week before and during each campaign.

    A receipt line that a till sends again counts once.  Campaigns are laid out
    by day, so a sale finds all that its day belongs to in one join on the day.
    """
    before, during = F.date_sub("start_date", DAYS_BEFORE), F.date_sub("start_date", 1)
    days = [(before, during, False), (F.col("start_date"), F.col("end_date"), True)]
    calendar = None
    for first, last, running in days:
        part = campaigns.where(first <= last).select("campaign_id", F.explode(F.sequence(first, last)).alias("day"), F.lit(running).alias("running"))
        calendar = part if calendar is None else calendar.unionByName(part)
    sales = receipts.dropDuplicates(SALE).groupBy("store_id", "product_code", F.col("sold_at").cast("date").alias("day")).agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity").cast("long") * F.col("unit_price")).alias("revenue")
    )
    total = lambda measure, running: F.coalesce(F.sum(F.when(F.col("running") == running, F.col(measure))), F.lit(0).cast("long"))
    return sales.join(calendar, "day").groupBy("store_id", "campaign_id", "product_code").agg(
        total("units", False).alias("quantity_sold_before_promo"),
        total("units", True).alias("quantity_sold_after_promo"),
        total("revenue", False).alias("revenue_before"),
        total("revenue", True).alias("revenue_after"),
    )


def campaign_events_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the promotion figures of all receipts in ``root`` as table ``campaign_events``, replacing an earlier copy."""
    receipts = load_typed(tune(spark), table_path(root, "store_receipts"), STORE_RECEIPTS)
    events = campaign_events(receipts, PromotionTables.read(spark, root).campaigns)
    return replace_table(events, "campaign_events", "retail_events", default_table_root(spark))


# What the job returns, in DuckDB's SQL.
CAMPAIGN_EVENTS_BUILD_SQL = """
WITH s AS (SELECT DISTINCT line_id, store_id, product_code, quantity, unit_price, sold_at FROM store_receipts),
j AS (
  SELECT s.*, c.campaign_id, s.sold_at::DATE >= c.start_date AS running
  FROM s JOIN dim_campaigns c ON s.sold_at::DATE BETWEEN c.start_date - 7 AND c.end_date)
SELECT store_id, campaign_id, product_code,
       coalesce(sum(quantity) FILTER (NOT running), 0)::BIGINT AS quantity_sold_before_promo, coalesce(sum(quantity) FILTER (running), 0)::BIGINT AS quantity_sold_after_promo,
       coalesce(sum(quantity::BIGINT * unit_price) FILTER (NOT running), 0)::BIGINT AS revenue_before, coalesce(sum(quantity::BIGINT * unit_price) FILTER (running), 0)::BIGINT AS revenue_after
FROM j GROUP BY 1, 2, 3
"""
