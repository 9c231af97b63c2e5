"""Declared-rule checks re-expressed as counting jobs.

A Parquet table enforces neither keys nor NOT NULL nor lengths, so a job
counts the rows that break each rule.  Each table is scanned once for its
NOT NULL and length rules (one aggregate of ``count_if``s) and once more
for its key (a grouped count with map-side combining).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.schemas import Constraints

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "violations"]


def _stack(row: DataFrame, entries: list[tuple[str, str, str]], table: str) -> DataFrame:
    """Turn one wide row of counts into one row per (rule, column)."""
    pairs = ", ".join(f"'{rule}', '{column}', `{alias}`" for rule, column, alias in entries)
    return row.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(entries)}, {pairs}) AS (rule, column_name, violations)",
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row, ``violations``: rows whose key is NULL or shared with another row."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.col(key).isNull() | (F.col("_n") > 1)
    return counted.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).alias("violations"))


def check_constraints(df: DataFrame, table: str, rules: Constraints) -> DataFrame:
    """Violation counts of one table: one row per rule and column, zeros included."""
    parts: list[DataFrame] = []
    for key in rules.primary_key:
        parts.append(
            key_violations(df, key).select(
                F.lit(table).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                F.lit(key).alias("column_name"),
                F.col("violations").cast("bigint"),
            )
        )
    aggs = []
    entries: list[tuple[str, str, str]] = []
    for i, c in enumerate(rules.not_null):
        alias = f"nn{i}"
        aggs.append(F.count_if(F.col(c).isNull()).alias(alias))
        entries.append(("not_null", c, alias))
    for i, (c, limit) in enumerate(rules.max_length.items()):
        alias = f"ml{i}"
        aggs.append(F.count_if(F.char_length(F.col(c)) > F.lit(limit)).alias(alias))
        entries.append(("max_length", c, alias))
    if aggs:
        stacked = _stack(df.agg(*aggs), entries, table)
        parts.append(stacked.select(*[F.col(c) for c in VIOLATION_COLUMNS[:3]], F.col("violations").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
