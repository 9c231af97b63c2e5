"""The promotion tables loaded from text deliveries, with unreadable records set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir
from shelfwise.sources.deliveries import read_records
from shelfwise.sources.schemas import PROMOTION_CONSTRAINTS, PROMOTION_SCHEMAS
from shelfwise.sources.tables import default_table_root, replace_table

QUARANTINE = "promotion_quarantine"


def load_promotion_text(spark: SparkSession, folder: str, format: str = "csv", database: str = "retail_events", root: str | None = None) -> DataFrame:
    """Write the four promotion tables from the deliveries ``folder/<table>``, replacing earlier copies.

    ``format`` is ``csv`` or ``json``, see ``sources.deliveries``.  A record
    that does not fit the declared types, or lacks a value it must have, goes
    to table ``promotion_quarantine`` (table_name, record) as it was delivered,
    so loaded and quarantined records add up to the delivered ones.  All
    deliveries are read before the first table is replaced; one that lacks a
    declared column stops the job.  Returns the events as loaded.
    """
    root = root or default_table_root(spark)
    records = {name: read_records(spark, f"{folder.rstrip('/')}/{name}", schema, format) for name, schema in PROMOTION_SCHEMAS.items()}
    loaded, refused = {}, None
    for name, found in records.items():
        fit = F.col("readable")
        for column in PROMOTION_CONSTRAINTS[name].not_null:
            fit &= F.col(f"row.{column}").isNotNull()
        path = new_run_dir(spark, f"read-{name}")
        found.select(F.when(~fit, F.col("record")).alias("record"), F.when(fit, F.col("row")).alias("row")).write.parquet(path)
        read = spark.read.parquet(path)
        loaded[name] = read.where("row IS NOT NULL").select("row.*")
        bad = read.where("row IS NULL").select(F.lit(name).alias("table_name"), "record")
        refused = bad if refused is None else refused.unionByName(bad)
    replace_table(refused, QUARANTINE, database, root)
    tables = {name: replace_table(df, name, database, root) for name, df in loaded.items()}
    return tables["fact_events"]
