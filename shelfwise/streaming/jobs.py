"""Streaming jobs over arriving sales and promotion files.

Each job reads Parquet files as they land in a folder, keeps its progress
(and any aggregation or de-duplication state) in a checkpoint under the
shared folder, and writes to a named table:

* ``incremental_sales_load``   - append every arriving row, unchanged
* ``streaming_monthly_units``  - keep units per 'yyyy-MM' month current
* ``streaming_campaign_uplift``- keep units and uplift per campaign current
* ``streaming_sales_dedup``    - append each distinct sales row exactly once

Progress is recorded per micro-batch, so a job stopped at any point and
started again with the same checkpoint neither loses nor repeats a row.
Late rows for earlier months are simply added: there is no watermark,
because nothing may be dropped for lateness.  The aggregate state is one
row per month or campaign; the de-duplication state is one key per
distinct row, kept in the RocksDB state store so it can exceed memory.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.columns import units, year_month
from shelfwise.session import shared_dir
from shelfwise.sources.schemas import FACT_EVENTS, FACT_SALES_MONTHLY
from shelfwise.sources.tables import default_table_root, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the kept rows would cost a second lookup for each one.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_arriving(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files matching ``file_glob`` in ``folder`` under ``schema``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """(folder, file filter) that stream the table ``name`` stored under ``root``.

    A table kept as a folder streams all its Parquet files; one kept as a
    single file is picked out of the folder that holds it.
    """
    path = table_path(root, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path, "*.parquet") if store.getFileStatus(place).isDirectory() else (root, f"{name}.parquet")


def stream_location(spark: SparkSession, job: str, source: str) -> str:
    """A stable checkpoint folder per job and source, under the shared folder."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/streams/{job}-{tag}"


def start_sales_load(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    table: str = "fact_sales_monthly_stream",
    database: str = "sales",
    root: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append arriving sales rows, unchanged, to ``database.table`` (partitioned by fiscal year)."""
    rows = read_arriving(spark, folder, FACT_SALES_MONTHLY, file_glob, max_files_per_trigger)
    root = root or default_table_root(spark)
    checkpoint = checkpoint or stream_location(spark, f"{database}.{table}", folder + file_glob)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", f"{root}/{database}/{table}")
        .partitionBy("fiscal_year")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.toTable(f"`{database}`.`{table}`")


def _overwrite_each_batch(database: str, table: str, root: str):
    """foreachBatch sink writing the complete aggregate as the table's new content."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format("parquet").option("path", f"{root}/{database}/{table}").saveAsTable(
            f"`{database}`.`{table}`"
        )

    return write


def _start_totals(
    spark: SparkSession,
    totals: DataFrame,
    table: str,
    database: str,
    root: str | None,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    root = root or default_table_root(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(database, table, root))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_units_totals(rows: DataFrame) -> DataFrame:
    """Units per 'yyyy-MM' month of a (possibly streaming) sales frame."""
    return rows.groupBy(year_month("date").alias("month")).agg(F.sum(units()).alias("total_units_sold"))


def campaign_uplift_totals(rows: DataFrame) -> DataFrame:
    """Units before, during and the uplift per campaign id of a (possibly streaming) event frame."""
    agg = rows.groupBy("campaign_id").agg(
        F.sum(units("quantity_sold_before_promo")).alias("total_before"),
        F.sum(units("quantity_sold_after_promo")).alias("total_after"),
    )
    return agg.withColumn("uplift", F.col("total_after") - F.col("total_before"))


def start_monthly_units(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    table: str = "monthly_units_live",
    database: str = "sales",
    root: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``database.table`` equal to the units per month of every row seen so far."""
    rows = read_arriving(spark, folder, FACT_SALES_MONTHLY, file_glob, max_files_per_trigger)
    checkpoint = checkpoint or stream_location(spark, f"{database}.{table}", folder + file_glob)
    return _start_totals(spark, monthly_units_totals(rows), table, database, root, checkpoint, available_now)


def start_campaign_uplift(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    table: str = "campaign_uplift_live",
    database: str = "retail_events",
    root: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``database.table`` equal to the per-campaign totals of every event seen so far."""
    rows = read_arriving(spark, folder, FACT_EVENTS, file_glob, max_files_per_trigger)
    checkpoint = checkpoint or stream_location(spark, f"{database}.{table}", folder + file_glob)
    return _start_totals(spark, campaign_uplift_totals(rows), table, database, root, checkpoint, available_now)


def start_sales_dedup(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    table: str = "fact_sales_distinct",
    database: str = "sales",
    root: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct sales row (all five columns, NULLs equal) exactly once.

    The set of rows already emitted lives in the streaming state store,
    partitioned by row hash across the cluster, so a copy arriving any time
    later is still recognised.
    """
    rows = read_arriving(spark, folder, FACT_SALES_MONTHLY, file_glob, max_files_per_trigger)
    root = root or default_table_root(spark)
    checkpoint = checkpoint or stream_location(spark, f"{database}.{table}", folder + file_glob)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer = (
        rows.dropDuplicates(list(rows.columns))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", f"{root}/{database}/{table}")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query keeps the settings it starts with; other queries of the session keep theirs.
    before = {setting: spark.conf.get(setting, None) for setting in STATE_SETTINGS}
    for setting, value in STATE_SETTINGS.items():
        spark.conf.set(setting, value)
    try:
        return writer.toTable(f"`{database}`.`{table}`")
    finally:
        for setting, value in before.items():
            spark.conf.unset(setting) if value is None else spark.conf.set(setting, value)


def run_to_end(query: StreamingQuery, spark: SparkSession, database: str, table: str) -> DataFrame:
    """Wait for an ``availableNow`` query to drain its input; return the table it writes.

    The table is read from its folder rather than through the catalog: a
    streaming file sink records its committed files in ``_spark_metadata``,
    and a read by path lists exactly those, so files left by a batch that
    failed part-way are never counted.  (A catalog read of a partitioned
    table would also see only the partitions registered at creation.)
    """
    query.awaitTermination()
    full = f"`{database}`.`{table}`"
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()
    location = next((r.data_type for r in details if r.col_name == "Location"), None)
    if location is None:
        return spark.table(full)
    return spark.read.parquet(location)


# Reference SQL (DuckDB dialect) for the final table of each stream once
# every input row has arrived; tests compare the drained tables with it.
INCREMENTAL_SALES_LOAD_SQL = """
SELECT date, product_code, customer_code, sold_quantity, fiscal_year FROM fact_sales_monthly
"""

STREAMING_MONTHLY_UNITS_SQL = """
SELECT strftime(date, '%Y-%m') AS month, sum(sold_quantity)::BIGINT AS total_units_sold
FROM fact_sales_monthly GROUP BY 1
"""

STREAMING_CAMPAIGN_UPLIFT_SQL = """
SELECT campaign_id, sum(quantity_sold_before_promo)::BIGINT AS total_before,
       sum(quantity_sold_after_promo)::BIGINT AS total_after,
       (sum(quantity_sold_after_promo) - sum(quantity_sold_before_promo))::BIGINT AS uplift
FROM fact_events GROUP BY campaign_id
"""

STREAMING_SALES_DEDUP_SQL = """
SELECT DISTINCT date, product_code, customer_code, sold_quantity, fiscal_year FROM fact_sales_monthly
"""
