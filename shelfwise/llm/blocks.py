"""Comparing rows that share a key, in blocks of bounded size however common the key is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_in_blocks(rows: DataFrame, key: list[str], ident: str, size: int) -> DataFrame:
    """``rows`` dealt to blocks in which each row of a key meets each of its ``home`` rows exactly once.

    ``rows`` has a boolean ``home``: such rows ask and are asked for, others
    only ask.  The result starts with the columns of ``key`` and the two
    numbers of the block, by which it is partitioned and sorted, and adds
    ``asks`` and ``asked``, the row's parts in the block.  A block holds about
    ``size`` rows of either part; rows of a common key are repeated once for
    each block they have to visit.  Keys with a single row are left out, and
    no column of ``key`` may be NULL.
    """
    counts = rows.groupBy(*key).agg(F.count("*").alias("_rows"), F.count_if("home").alias("_homes")).where("_rows > 1 AND _homes > 0")
    blocks = counts.select(*key, F.ceil(F.col("_rows") / size).cast("int").alias("_across"), F.ceil(F.col("_homes") / size).cast("int").alias("_down"))
    place = F.xxhash64(ident)
    placed = rows.join(blocks, key).withColumn("_i", F.pmod(place, "_across").cast("int")).withColumn("_j", F.pmod(place, "_down").cast("int"))
    as_asking = F.transform(F.sequence(F.lit(0), F.col("_down") - 1), lambda j: F.struct(F.col("_i").alias("i"), j.alias("j")))
    as_asked = F.transform(F.sequence(F.lit(0), F.col("_across") - 1), lambda i: F.struct(i.alias("i"), F.col("_j").alias("j")))
    visits = F.explode(F.when(F.col("home"), F.array_union(as_asking, as_asked)).otherwise(as_asking))
    rest = [c for c in rows.columns if c not in key]
    dealt = placed.withColumn("_at", visits).select(
        *key,
        F.col("_at.i").alias("across"),
        F.col("_at.j").alias("down"),
        (F.col("_at.i") == F.col("_i")).alias("asks"),
        (F.col("home") & (F.col("_at.j") == F.col("_j"))).alias("asked"),
        *rest,
    )
    return dealt.repartition(*key, "across", "down").sortWithinPartitions(*key, "across", "down")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The sorted ``batches`` cut anew so that none ends within a group; the first ``keys`` columns name the group."""
    kept = None
    for batch in batches:
        if not len(batch):
            continue
        if kept is not None:
            batch = pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
        last = np.ones(len(batch), bool)
        for column in batch.columns[:keys]:
            last &= pc.equal(column, column[-1]).to_numpy(zero_copy_only=False)
        start = len(batch) - int(last.sum())
        if start:
            yield batch.slice(0, start)
        kept = batch.slice(start)
    if kept is not None:
        yield kept


def group_bounds(batch: pa.RecordBatch, keys: int) -> np.ndarray:
    """The first row of each group of a sorted batch, and its end."""
    changed = np.zeros(max(len(batch) - 1, 0), bool)
    for column in batch.columns[:keys]:
        changed |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(batch)]])
