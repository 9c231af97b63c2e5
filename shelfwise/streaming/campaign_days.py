"""Daily units and revenue of each campaign, kept up to date while till receipts arrive.

Receipts of campaign days are kept by day.  Every batch adds its own and sums
up anew only the days that it touched, so a receipt that a till sends again
counts once however much later it comes, and no state grows with the stream.
A batch that is repeated after a stop replaces exactly what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.session import new_run_dir, tune
from shelfwise.sources.schemas import STORE_RECEIPTS
from shelfwise.sources.tables import PromotionTables, default_table_root
from shelfwise.streaming.jobs import read_arriving, stream_location, table_source

IN_TIME = "INTERVAL 48 HOURS"
SALE = "line_id BIGINT, store_id STRING, product_code STRING, quantity INT, unit_price INT, sold_at TIMESTAMP_NTZ"
# Columns and partitions of the tables: sales by day and batch, totals by day, late receipts by batch.
SALES = (f"{SALE}, day DATE, batch BIGINT", "day, batch")
TOTALS = ("campaign_id STRING, units BIGINT, revenue BIGINT, day DATE", "day")
LATE = (f"{SALE}, received_at TIMESTAMP_NTZ, batch BIGINT", "batch")


def campaign_calendar(campaigns: DataFrame) -> DataFrame:
    """(campaign_id, day) for each day of each campaign."""
    return campaigns.where("start_date <= end_date").select("campaign_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))


def daily_totals(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """(campaign_id, units, revenue, day) of ``sales``, in which a repeated sale counts once."""
    once = sales.drop("batch").distinct()
    by_day = once.groupBy("day").agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity").cast("long") * F.col("unit_price")).alias("revenue"))
    return by_day.join(calendar, "day").select("campaign_id", "units", "revenue", "day")


def _replace_parts(rows: DataFrame, table: str) -> None:
    """Write ``rows`` into ``table``, replacing only the partitions they belong to."""
    rows.select(*rows.sparkSession.table(table).columns).write.insertInto(table, overwrite=True)


def start_campaign_days(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    campaigns: DataFrame,
    table: str = "campaign_days_live",
    database: str = "retail_events",
    root: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``database.table`` equal to the daily totals of every receipt seen so far.

    A receipt received over 48 hours after its sale goes to ``<table>_late``
    instead.  The others, if sold during a campaign, are kept in ``<table>_sales``.
    """
    root = root or default_table_root(spark)
    names = {part: f"`{database}`.`{table}{part}`" for part in ("", "_sales", "_late")}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for (part, full), (columns, by) in zip(names.items(), (TOTALS, SALES, LATE)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet PARTITIONED BY ({by}) LOCATION '{root}/{database}/{table}{part}'")
        # Adding no rows makes the folder; a new catalog does not know the parts that earlier runs wrote.
        spark.table(full).limit(0).write.insertInto(full)
        spark.catalog.recoverPartitions(full)
    calendar = campaign_calendar(campaigns)

    def add(receipts: DataFrame, batch: int) -> None:
        # The batch has a session of its own.
        session = receipts.sparkSession
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        late = F.coalesce(F.col("received_at") > F.col("sold_at") + F.expr(IN_TIME), F.lit(False))
        numbered = receipts.withColumn("batch", F.lit(batch).cast("long"))
        _replace_parts(numbered.where(late), names["_late"])
        in_time = numbered.where(~late).withColumn("day", F.col("sold_at").cast("date"))
        _replace_parts(in_time.join(calendar.select("day").distinct(), "day", "left_semi").drop("received_at").distinct(), names["_sales"])
        kept = session.table(names["_sales"])
        # At most the days of all campaigns.
        touched = [r.day for r in kept.where(F.col("batch") == batch).select("day").distinct().collect()]
        _replace_parts(daily_totals(kept.where(F.col("day").isin(touched)), calendar), names[""])

    checkpoint = checkpoint or stream_location(spark, f"{database}.{table}", folder + file_glob)
    writer = read_arriving(spark, folder, STORE_RECEIPTS, file_glob, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_totals(spark: SparkSession, table: str = "campaign_days_live", database: str = "retail_events") -> DataFrame:
    """The daily totals as the last batch left them."""
    full = f"`{database}`.`{table}`"
    spark.catalog.refreshTable(full)
    return spark.table(full).select("campaign_id", "day", "units", "revenue")


def streaming_campaign_days(spark: SparkSession, root: str) -> DataFrame:
    """Take in all receipts in ``root`` as a stream, into tables of this run; returns the daily totals."""
    run = new_run_dir(tune(spark), "campaign-days")
    table = f"campaign_days_{run[-12:]}"
    campaigns = PromotionTables.read(spark, root).campaigns
    start_campaign_days(spark, *table_source(spark, root, "store_receipts"), campaigns, table, root=f"{run}/tables", checkpoint=f"{run}/progress").awaitTermination()
    return read_totals(spark, table)


# What the tables hold once every receipt has arrived, in DuckDB's SQL.
STREAMING_CAMPAIGN_DAYS_SQL = """
WITH s AS (
  SELECT DISTINCT line_id, store_id, product_code, quantity, unit_price, sold_at FROM store_receipts
  WHERE received_at <= sold_at + INTERVAL 48 HOUR)
SELECT campaign_id, sold_at::DATE AS day, sum(quantity)::BIGINT AS units, sum(quantity::BIGINT * unit_price)::BIGINT AS revenue
FROM s JOIN dim_campaigns ON sold_at::DATE BETWEEN start_date AND end_date GROUP BY 1, 2
"""
