"""Mixing sources to target weights with a hypergeometric splitting tree.

Each source's documents are dealt at random into blocks of about
``BLOCK_DOCUMENTS``.  A source's target is met by whole passes over its
blocks, then by some blocks more, and within the last block by documents that
still fit.  A tree then splits the sources' exact block quotas among the
output shards: each node gives its left half a multivariate-hypergeometric
draw of its blocks, as if all of them had been shuffled together.  Shards
take disjoint runs of the drawn blocks and are shuffled locally.

Everything is written with DataFrame functions.  Only sums per source or
block are moved to make the plan; the documents themselves are moved once, by
``mix_documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import read_table, stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_DOCUMENTS = 500


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size, ...) with each one's rank and target in words.

    Sources in code-point order, NULL last, weigh ``WEIGHTS`` in turn and
    divide ``share`` times all words.  No target passes ``most`` times its
    source's size; what is left over goes to the others by weight.  Sorted by
    how soon they fill up, sources are full up to the first one whose part of
    the remainder fits.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    weights = F.array(*map(F.lit, WEIGHTS))
    ranked = sources.withColumn("rank", F.row_number().over(by_name) - 1).select(
        "*",
        weights[F.col("rank") % len(WEIGHTS)].alias("weight"),
        (F.col("source_size") * most).alias("limit"),
        (F.sum("source_size").over(everything) * share).alias("total"),
    )
    before = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", (F.col("total") - before) / weight_left)
    full = F.col("limit") <= F.col("level") * F.col("weight")
    shared_level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full, F.col("limit")).otherwise(F.least(F.col("limit"), shared_level * F.col("weight")))
    return level.withColumn("target", target).drop("weight", "limit", "total", "level")


def hypergeometric(total: Column, colour: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` balls out of ``total`` are among the ``colour`` ones, by inverting the distribution at ``chance``.

    Only counts within about ten standard deviations are weighed; the others'
    probability is below the precision of a double.
    """
    share = colour / F.greatest(total, F.lit(1))
    spread = F.sqrt(F.greatest(drawn * share * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1)), F.lit(0.0)))
    middle, reach = F.floor(drawn * share), F.ceil(10 * spread) + 2
    low = F.greatest(F.lit(0), drawn - (total - colour), middle - reach).cast("long")
    high = F.least(drawn, colour, middle + reach).cast("long")
    ratio = lambda k: F.try_divide((colour - k) * (drawn - k), (k + 1) * (total - colour - drawn + k + 1))
    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
    weighed = F.aggregate(F.sequence(low, high), start, lambda s, k: F.struct((s["weight"] * ratio(k)).alias("weight"), (s["sum"] + s["weight"]).alias("sum")))
    start = F.struct(F.lit(1.0).alias("weight"), (weighed["sum"] * chance).alias("left"), low.alias("count"))
    return F.aggregate(
        F.sequence(low, high),
        start,
        lambda s, k: F.struct((s["weight"] * ratio(k)).alias("weight"), (s["left"] - s["weight"]).alias("left"), F.when(s["left"] >= 0, k).otherwise(s["count"]).alias("count")),
        lambda s: s["count"],
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(shard, rank, blocks): ``quotas`` (rank, blocks) split among ``shards`` by the tree.

    All quotas travel as one array per tree node, one entry per source.
    """
    colours = F.transform(F.sort_array(F.collect_list(F.struct("rank", "blocks"))), lambda q: q["blocks"])
    nodes = quotas.agg(colours.alias("quota")).select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quota")
    for _ in range(max(shards - 1, 0).bit_length()):
        everything = F.aggregate("quota", F.lit(0).cast("long"), lambda s, q: s + q)
        half = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        seats = F.floor(everything * (half - F.col("low")) / (F.col("high") - F.col("low"))).cast("long")
        nodes = nodes.select("low", "high", "quota", half.alias("half"), everything.alias("total"), seats.alias("seats"))
        start = F.struct(F.col("total").alias("total"), F.col("seats").alias("seats"), F.array().cast("array<bigint>").alias("taken"))

        def draw(state: Column, quota: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), F.col("low"), F.col("high"), F.size(state["taken"])), F.lit(1 << 52)) / float(1 << 52)
            return F.transform(
                F.array(hypergeometric(state["total"], quota, state["seats"], chance)),
                lambda n: F.struct((state["total"] - quota).alias("total"), (state["seats"] - n).alias("seats"), F.concat(state["taken"], F.array(n)).alias("taken")),
            )[0]

        left = F.aggregate("quota", start, draw, lambda s: s["taken"])
        nodes = nodes.withColumn("left", left)
        rest = F.zip_with("quota", "left", lambda q, n: q - n)
        halves = F.array(F.struct(F.col("low"), F.col("half").alias("high"), F.col("left").alias("quota")), F.struct(F.col("half").alias("low"), F.col("high"), rest.alias("quota")))
        whole = F.array(F.struct("low", "high", "quota"))
        nodes = nodes.select(F.inline(F.when(F.col("high") - F.col("low") > 1, halves).otherwise(whole)))
    return nodes.select(F.col("low").alias("shard"), F.posexplode("quota").alias("rank", "blocks"))


def plan_mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, shards: int = 16, seed: int = 11) -> DataFrame:
    """One row per source: size, target, and what decides how often each of its documents is taken.

    ``docs`` has doc_id, source and size.  ``with_copies`` applies the plan.
    """
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("n_blocks"))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("n_blocks"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = source_targets(sources, share, most).withColumn("passes", passes.cast("int"))
    sources = stage(sources.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-sources")

    keyed = docs.join(sources.select(F.col("source").alias("_source"), "rank", "n_blocks", "rest"), F.col("source").eqNullSafe(F.col("_source")))
    blocks = keyed.withColumn("block", block).groupBy("rank", "block").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    running = F.sum("words").over(Window.partitionBy("rank").orderBy("block")) - F.col("words")
    last = blocks.withColumn("before", running).where("before <= rest AND before + words > rest").select("rank", F.col("block").alias("last_block"), (F.col("rest") - F.col("before")).alias("room"))
    inner = keyed.withColumn("block", block).join(last, "rank").where("block = last_block")
    waiting = F.sort_array(F.collect_list(F.struct(F.xxhash64("doc_id", F.lit(seed + 1)).alias("turn"), "doc_id", "size")))
    start = F.struct(F.first("room").alias("room"), F.array().cast("array<bigint>").alias("taken"))
    fit = lambda s, d: F.when(d["size"] <= s["room"], F.struct((s["room"] - d["size"]).alias("room"), F.concat(s["taken"], F.array(d["doc_id"])).alias("taken"))).otherwise(s)
    chosen = inner.groupBy("rank", "last_block").agg(waiting.alias("waiting"), start.alias("start")).select("rank", "last_block", F.aggregate("waiting", F.col("start"), fit, lambda s: s["taken"]).alias("last_taken"))
    plan = sources.join(chosen, "rank", "left").withColumn("last_block", F.coalesce("last_block", F.lit(0))).withColumn("last_taken", F.coalesce("last_taken", F.array().cast("array<bigint>")))
    plan = stage(plan.withColumn("blocks", F.col("passes") * F.col("n_blocks") + F.col("last_block") + 1), "mix-plan")

    split = split_quotas(plan.select("rank", "blocks"), shards, seed)
    ends = F.sum("blocks").over(Window.partitionBy("rank").orderBy("shard"))
    by_source = split.select("rank", "shard", ends.alias("end")).groupBy("rank").agg(F.sort_array(F.collect_list("end")).alias("shard_ends"))
    return stage(plan.join(by_source, "rank"), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 11) -> DataFrame:
    """``docs`` (doc_id, source, size, ...) with source_size, target and copies, the shard of each copy taken.

    The plan has one row per source, so the join moves no document.
    """
    plan = plan.select(F.struct(*plan.columns).alias("_plan"))
    p = F.col("_plan")
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), p["n_blocks"])
    in_rest = (block < p["last_block"]) | ((block == p["last_block"]) & F.array_contains(p["last_taken"], F.col("doc_id")))
    count = p["passes"] + F.coalesce(in_rest, F.lit(False)).cast("int")
    turns = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    shard = lambda turn: F.size(F.filter(p["shard_ends"], lambda end: end <= turn * p["n_blocks"] + block))
    joined = docs.join(plan, F.col("source").eqNullSafe(p["source"]), "left")
    return joined.select(*[docs[c] for c in docs.columns], p["source_size"].alias("source_size"), p["target"].alias("target"), F.transform(turns, shard).alias("copies"))


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words of the whole text (NULL: 0)."""
    return docs.select(F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, shards: int = 16, seed: int = 11) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated or left out as the targets ask, one partition or more per shard in random order.

    NULL sources form a source of their own.  Rows without words never
    change a source's size and follow its blocks.  Rows without a ``doc_id``
    or with the same one are taken together.  All columns pass through.
    """
    plan = plan_mix(stage(sized(docs), "mix-sizes"), share, most, shards, seed)
    keys = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").cast("long"), "source")
    drawn = with_copies(keys, plan, seed).select("_row", F.posexplode("copies").alias("_turn", "_shard"))
    order = F.xxhash64("_row.doc_id", "_turn", F.lit(seed + 2))
    dealt = drawn.withColumn("_order", order).repartition("_shard", F.pmod("_order", F.lit(16))).sortWithinPartitions("_shard", "_order")
    return dealt.select("_row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words of each document the mix of ``documents`` takes."""
    docs = stage(sized(read_table(spark, root, "documents")), "mix-sizes")
    return with_copies(docs, plan_mix(docs)).select("doc_id", "size", "source_size", "target", (F.size("copies") * F.col("size")).alias("taken"))
