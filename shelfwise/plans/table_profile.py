"""A profile of every column: gaps, extremes, different values and the value that dominates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import tune
from shelfwise.sources.schemas import PROMOTION_SCHEMAS, SALES_SCHEMAS
from shelfwise.sources.tables import default_table_root, replace_table, scan_table

PROFILED = {**SALES_SCHEMAS, **PROMOTION_SCHEMAS}


def _sortable(field: T.StructField) -> F.Column:
    """A value as (number to sort by, text); text sorts by code point and has no number."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        number = F.lit(None)
    elif isinstance(field.dataType, T.DateType):
        number = F.unix_date(value)
    else:
        number = value
    return F.struct(number.cast("decimal(38,6)").alias("number"), value.cast("string").alias("text")).alias(field.name)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, whose columns are numbers, dates or text.

    Columns: column_name, row_count, null_count, distinct_count, min_value,
    max_value, top_value (the smallest of equally frequent ones), top_count.
    NULLs count as rows only, so a column without values has NULL values and
    counts of 0.  The table is read once; each task counts equal values before
    they are shuffled, so a dominating value is one row per task.
    """
    # An empty table has columns too.
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, df.columns))).alias("column_name"), F.lit(None).cast("struct<number: decimal(38,6), text: string>").alias("value"), F.lit(0).cast("long").alias("n"))
    values = df.select(*map(_sortable, df.schema.fields)).unpivot([], df.columns, "column_name", "value")
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n")).unionByName(names)
    filled = F.col("value.text").isNotNull()
    known = F.when(filled, F.col("value"))
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), "value"))).alias("top")
    found = counts.groupBy("column_name").agg(F.sum("n").alias("row_count"), F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("null_count"), F.count_if(filled).alias("distinct_count"), F.min(known).alias("low"), F.max(known).alias("high"), top)
    return found.select("column_name", "row_count", "null_count", "distinct_count", F.col("low.text").alias("min_value"), F.col("high.text").alias("max_value"), F.col("top.value.text").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"))


def table_profile_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the profile of all sales and promotion tables in ``root`` as table ``table_profile``, replacing an earlier copy."""
    tune(spark)
    profiles = [profile_columns(scan_table(spark, root, name)).select(F.lit(name).alias("table_name"), "*") for name in PROFILED]
    return replace_table(reduce(DataFrame.unionByName, profiles), "table_profile", "quality", default_table_root(spark))


# What the job returns, in DuckDB's SQL.
TABLE_PROFILE_WRITE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count, min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value,
       (SELECT {column}::VARCHAR FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1) AS top_value,
       coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})), 0) AS top_count
FROM {table}"""
    for table, schema in PROFILED.items()
    for column in schema.names
)
