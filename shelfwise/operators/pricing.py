"""Pricing a fact table against yearly rate tables, aggregated early.

Revenue-style measures are sums over the pairs an inner join makes:
``sum(q * r)`` over every (sale, rate row) pair with the same key.  When a
report groups at a grain that contains the join key, that sum factorises
per key as ``(sum of q) * (sum of r)``, and ``sum(q)`` over the pairs is
``(sum of q) * (number of rate rows)``.  So the fact is first summed to
(report grain + join key) with a partial, map-side aggregate, and only those
totals meet the rate table.  The join then shuffles a small fraction of
the fact, the hot keys of a skewed fact are already collapsed, and repeated
rate rows still count once per pair, exactly as the row-level join would.

NULLs behave as in the row-level join: a NULL quantity or rate adds nothing,
and a total is NULL only when no pair had both values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import units


def sum_quantities(
    sales: DataFrame, grain: Sequence[str], qty: str = "sold_quantity", out: str = "qty"
) -> DataFrame:
    """Sum of quantities per ``grain`` (rows with every quantity NULL give NULL)."""
    return sales.groupBy(*grain).agg(F.sum(units(qty)).alias(out))


def rate_totals(
    rates: DataFrame,
    key_map: dict[str, str],
    rate: str,
    prefix: str,
) -> DataFrame:
    """Per rate key: ``{prefix}_sum`` (sum of non-NULL rates), ``{prefix}_rows``
    (all rows, NULL rates included) and ``{prefix}_valued`` (rows with a rate).

    ``key_map`` maps the rate table's key columns to the names used on the
    fact side, e.g. ``{"cost_year": "fiscal_year"}``.
    """
    keys = [F.col(src).alias(dst) for src, dst in key_map.items()]
    return rates.groupBy(*keys).agg(
        F.sum(rate).alias(f"{prefix}_sum"),
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.count(rate).alias(f"{prefix}_valued"),
    )


def join_rate_totals(
    left: DataFrame,
    rates: DataFrame,
    key_map: dict[str, str],
    rate: str,
    prefix: str,
    how: str = "inner",
) -> DataFrame:
    """Attach ``rate_totals`` to ``left`` on the mapped key columns."""
    totals = rate_totals(rates, key_map, rate, prefix)
    return left.join(totals, on=list(key_map.values()), how=how)
