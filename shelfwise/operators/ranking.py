"""Ordering shapes: top-k, ranking with gaps, ranking within groups.

``top_k`` keeps ``orderBy`` next to ``limit`` so Spark plans a distributed
``TakeOrderedAndProject`` (each task keeps its own best ``n`` rows) instead
of a full sort.  Rank filters are written as ``rank <= n`` so the optimizer
inserts a partial ``WindowGroupLimit`` before the shuffle; only the best
rows of each task (plus ties) move, even for an unpartitioned ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order``; pass tie-breakers in ``order``."""
    return df.orderBy(*order).limit(n)


def with_rank(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partition: Sequence[str | Column] = (),
) -> DataFrame:
    """Adds ``rank()`` (gaps after ties) over ``order`` within ``partition``."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.rank().over(w))


def top_k_with_ties(
    df: DataFrame,
    order: Sequence[Column],
    n: int,
    name: str,
    partition: Sequence[str | Column] = (),
) -> DataFrame:
    """Rows ranked ``n`` or better, ties kept, within each partition group."""
    return with_rank(df, order, name, partition).where(F.col(name) <= F.lit(n))


def share_of_total(
    df: DataFrame, measure: str, name: str, partition: Sequence[str] = ()
) -> DataFrame:
    """Adds the sum of ``measure`` over ``partition`` (all rows when empty) as ``name``.

    Use it on aggregated rows only: an unpartitioned window gathers its
    input in one task.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return df.withColumn(name, F.sum(measure).over(w))


def merge_names(df: DataFrame, names: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Regroup rows whose ``names`` are equal ignoring case and accents.

    Each name is output as its smallest spelling (byte order).  Call it on
    rows already reduced to one per exact id or spelling: grouping on a
    collated key runs a sort-based aggregate, which is cheap on those few
    rows but not on a raw fact table.
    """
    from shelfwise.functions.columns import ci_ai

    keys = [ci_ai(n).alias(f"_ci_{i}") for i, n in enumerate(names)]
    out = df.groupBy(*keys).agg(*[F.min(n).alias(n) for n in names], *aggs)
    return out.drop(*[f"_ci_{i}" for i in range(len(names))])
