"""Checks on the promotion tables: declared rules, malformed ids, repeated
store-campaign-product combinations and references to unknown ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import ci_ai, is_hex_id
from shelfwise.operators.constraints import check_constraints
from shelfwise.sources.schemas import PROMOTION_CONSTRAINTS
from shelfwise.sources.tables import PromotionTables

EVENT_COLUMNS = [
    "event_id",
    "store_id",
    "campaign_id",
    "product_code",
    "base_price",
    "promo_type",
    "quantity_sold_before_promo",
    "quantity_sold_after_promo",
]


def check_promotion_constraints(p: PromotionTables) -> DataFrame:
    """Violations of every declared key, NOT NULL and length rule, one row per rule.

    Rows with zero violations are included, so the output always has one
    row per declared rule.
    """
    tables = p.as_dict()
    out = None
    for name, rules in PROMOTION_CONSTRAINTS.items():
        part = check_constraints(tables[name], name, rules)
        out = part if out is None else out.unionByName(part)
    return out


def events_malformed_ids(p: PromotionTables) -> DataFrame:
    """Event ids that are not 1-10 hexadecimal digits (e.g. ids mangled into numbers)."""
    bad = p.events.where(F.col("event_id").isNull() | ~is_hex_id("event_id"))
    return bad.groupBy("event_id").agg(F.count(F.lit(1)).alias("event_rows"))


def events_repeated_combinations(p: PromotionTables) -> DataFrame:
    """Store-campaign-product combinations held by more than one event row.

    ``distinct_rows`` = 1 means plain copies; more means conflicting events.
    Rows are first collapsed to distinct full rows with their multiplicity,
    so a combination repeated many times costs one row in the second step.
    """
    keys = ["store_id", "campaign_id", "product_code"]
    per_row = p.events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("n").alias("event_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("event_rows") > 1)


def events_unknown_references(p: PromotionTables) -> DataFrame:
    """Events referring to a store, campaign or product missing from its dimension.

    Ids compare ignoring case and accents.  The event table is first reduced
    to its distinct values with their row counts; only those meet the
    dimension in a collation-aware anti join.
    """

    def missing(col: str, dim: DataFrame) -> DataFrame:
        per_value = p.events.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        ids = dim.select(ci_ai(col).alias("_id")).where(F.col("_id").isNotNull())
        gone = per_value.join(ids, ci_ai(per_value[col]) == ids["_id"], "left_anti")
        return gone.agg(
            F.lit(col).alias("reference"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("missing_rows"),
            F.count(col).alias("missing_values"),
        )

    return (
        missing("store_id", p.stores)
        .unionByName(missing("campaign_id", p.campaigns))
        .unionByName(missing("product_code", p.products))
    )


# Reference SQL (DuckDB dialect, tables as views under their own names);
# tests compare each check with it.
def _constraint_rows_sql() -> str:
    parts = []
    for table, rules in PROMOTION_CONSTRAINTS.items():
        for key in rules.primary_key:
            parts.append(
                f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{key}' AS column_name, "
                f"(SELECT coalesce(sum(n), 0) FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY 1) "
                f"WHERE k IS NULL OR n > 1)::BIGINT AS violations"
            )
        for col in rules.not_null:
            parts.append(
                f"SELECT '{table}', 'not_null', '{col}', "
                f"(SELECT count(*) FROM {table} WHERE {col} IS NULL)::BIGINT"
            )
        for col, limit in rules.max_length.items():
            parts.append(
                f"SELECT '{table}', 'max_length', '{col}', "
                f"(SELECT count(*) FROM {table} WHERE length({col}) > {limit})::BIGINT"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_PROMOTION_CONSTRAINTS_SQL = _constraint_rows_sql()

EVENTS_MALFORMED_IDS_SQL = """
SELECT event_id, count(*) AS event_rows FROM fact_events
WHERE event_id IS NULL OR NOT regexp_full_match(event_id, '[0-9a-fA-F]{1,10}')
GROUP BY event_id
"""

EVENTS_REPEATED_COMBINATIONS_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM fact_events GROUP BY ALL)
SELECT store_id, campaign_id, product_code, sum(n)::BIGINT AS event_rows, count(*) AS distinct_rows
FROM r GROUP BY 1, 2, 3 HAVING sum(n) > 1
"""


def _unknown_sql(col: str, dim: str) -> str:
    key = "lower(strip_accents({}))"
    return (
        f"SELECT '{col}' AS reference, count(*) AS missing_rows, count(DISTINCT e.{col}) AS missing_values "
        f"FROM fact_events e WHERE NOT EXISTS (SELECT 1 FROM {dim} d "
        f"WHERE {key.format('d.' + col)} = {key.format('e.' + col)})"
    )


EVENTS_UNKNOWN_REFERENCES_SQL = "\nUNION ALL\n".join(
    [
        _unknown_sql("store_id", "dim_stores"),
        _unknown_sql("campaign_id", "dim_campaigns"),
        _unknown_sql("product_code", "dim_products"),
    ]
)
