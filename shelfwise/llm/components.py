"""Connected components of a link table, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the smallest of each component.

    ``component`` is the smallest node reachable.  Each turn hangs every
    node's larger neighbours below its smallest one, then does the same from
    the other side; the turns end when no link moves, after about the
    logarithm of the longest chain.  Links to itself or to NULL are ignored.
    Minima are combined before the shuffle, and the joins are plain equi-joins,
    so a node with very many links can be split at run time.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    stars = stage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        moved = hung.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = stage(moved.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct(), "links")
