"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks and components.

1. One pass over the texts gives each document the number of its distinct
   word shingles, a fingerprint of that set and a SuperMinHash signature.
2. Documents with equal sets form one class; only its smallest ``doc_id``
   goes on, so thousands of copies cost one row.
3. Bands of the signature put classes into buckets.  A large bucket is dealt
   into blocks, and every pair of blocks meets in a task of its own.  Within
   a task whole signatures are compared, which drops most false candidates.
4. Each class is first checked against its best connected partner of each
   bucket.  The links found that way join most classes into components.
5. Then every remaining candidate pair whose two sides lie in different
   components is checked, so no link that could join components is left out,
   while the pairs inside a component are never listed.

Checks compare the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import hashing as H
from shelfwise.llm.components import connected_components
from shelfwise.llm.staging import read_table, stage

SIGNATURE_SIZE = 256
# Classes of a bucket that meet in one task; larger buckets are dealt into blocks.
BLOCK_ROWS = 1024
# Signature pairs compared at a time within a task.
PAIRS_AT_ONCE = 1 << 16
# Members of cells whose signatures are unpacked at a time within a task.
MEMBERS_AT_ONCE = 1 << 12


def profile_texts(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature) of each row's ``text``.

    The signature keeps one byte of each of the SuperMinHash places.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(1)):
                hashes, _, _, first_word = H.words(texts, fold_case=True)
                values, bounds = H.distinct(*H.shingles(hashes, first_word, width))
                set_a, set_b = H.set_fingerprints(values, bounds)
                columns = [batch.column(0).slice(first, len(texts)), np.diff(bounds), set_a, set_b, _signature_bytes(values, bounds)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    names = ["doc_id", "n_shingles", "set_a", "set_b", "signature"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profile, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


@lru_cache(maxsize=64)
def _few_pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def _pairs_within(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``n`` rows, about ``PAIRS_AT_ONCE`` at a time."""
    if n <= 64:
        yield _few_pairs(n)
        return
    step = max(1, PAIRS_AT_ONCE // n)
    for first in range(0, n - 1, step):
        i, j = np.triu_indices(min(step, n - first), 1, n - first)
        yield i + first, j + first


def _cell_runs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, count) of runs of cells with about ``MEMBERS_AT_ONCE`` members."""
    run = (np.cumsum(sizes) - sizes) // MEMBERS_AT_ONCE
    edges = np.flatnonzero(np.diff(run, prepend=-1, append=-1)).tolist()
    yield from ((a, b - a) for a, b in zip(edges[:-1], edges[1:]))


def _signature_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One byte of each of the ``SIGNATURE_SIZE`` SuperMinHash places of every set."""
    places = H.mix(H.superminhash(values, bounds, SIGNATURE_SIZE)).astype(np.uint8)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(SIGNATURE_SIZE), len(places), [None, pa.py_buffer(places.tobytes())]).cast(pa.binary())


def candidate_pairs(classes: DataFrame, percent: int, rows: int, hubs_only: bool, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Distinct candidate pairs (a, b) of ``classes`` (id, n, signature, component) that share a band.

    Pairs inside one component are left out.  ``hubs_only`` keeps, for each
    class of a bucket, only the partner with the most partners of its own.
    The whole-signature test lets a pair pass from 4.5 standard errors below
    ``percent`` on, so it loses about one link in 300,000 at the threshold.
    Signatures have ``size`` places, of which the first ``SIGNATURE_SIZE`` are banded.
    """
    share = percent / 100
    enough = size * (share - 4.5 * (share * (1 - share) / size) ** 0.5)
    n_bands = SIGNATURE_SIZE // rows
    keys = F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), lambda k: F.substring(F.col("signature"), k * rows + 1, F.lit(rows)))
    members = classes.select("id", F.posexplode(keys).alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cells = (
        members.join(shared, ["band", "key"])
        .select("id", "band", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("id", "band", "key", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    member = F.struct("id", "n", "component", F.col("own").alias("block"), "signature")
    met = cells.join(classes, "id").groupBy("band", "key", "low", "high").agg(F.collect_list(member).alias("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count in _cell_runs(np.diff(batch.column(2).offsets.to_numpy())):
                yield from compare_cells(batch.slice(first, count))

    def compare_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        band, crossing = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        lists = batch.column(2)
        sizes = np.diff(lists.offsets.to_numpy())
        starts = np.concatenate([[0], np.cumsum(sizes)])
        ids, n, component, block, signature = lists.flatten().flatten()
        ids, n, component, block = (x.to_numpy() for x in (ids, n, component, block))
        places = np.frombuffer(b"".join(signature.to_pylist()), np.uint8).reshape(-1, size)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def test() -> None:
            if not waiting:
                return
            a, b, cell = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            for at in range(0, len(a), PAIRS_AT_ONCE):
                i, j, c = a[at : at + PAIRS_AT_ONCE], b[at : at + PAIRS_AT_ONCE], cell[at : at + PAIRS_AT_ONCE]
                alike = places[i] == places[j]
                good = alike.sum(axis=1) >= enough
                i, j, c, alike = i[good], j[good], c[good], alike[good]
                if not hubs_only:  # a pair that shares several bands is returned by the first
                    same = alike[:, : n_bands * rows].reshape(-1, n_bands, rows).all(axis=2)
                    first = same.argmax(axis=1) == band[c]
                    i, j, c = i[first], j[first], c[first]
                found.append((i, j, c))

        count = 0
        for cell in range(len(sizes)):
            for i, j in _pairs_within(int(sizes[cell])):
                i, j = i + starts[cell], j + starts[cell]
                fits = (component[i] != component[j]) & (np.minimum(n[i], n[j]) * 100 >= percent * np.maximum(n[i], n[j]))
                if crossing[cell]:
                    fits &= block[i] != block[j]
                waiting.append((i[fits], j[fits], np.full(int(fits.sum()), cell)))
                count += int(fits.sum())
                if count >= PAIRS_AT_ONCE:
                    test()
                    count = 0
        test()
        if not found:
            return
        i, j, _ = (np.concatenate(x) for x in zip(*found))
        if hubs_only:
            one, two = np.concatenate([i, j]), np.concatenate([j, i])
            partners = np.bincount(one, minlength=len(ids))
            order = np.lexsort((ids[two], -partners[two], one))
            one, two = one[order], two[order]
            best = np.concatenate([[True], one[1:] != one[:-1]]) if len(one) else np.zeros(0, bool)
            i, j = one[best], two[best]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[i], ids[j])), pa.array(np.maximum(ids[i], ids[j]))], names=["a", "b"])

    return met.select("band", F.col("low") != F.col("high"), "members").mapInArrow(compare, "a long, b long").distinct()


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles, more): the distinct shingle hashes of each row's ``text``, and a second signature independent of the first."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(1)):
                hashes, _, _, first_word = H.words(texts, fold_case=True)
                values, bounds = H.distinct(*H.shingles(hashes, first_word, width))
                shingles = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
                more = _signature_bytes(H.mix(values + np.uint64(1)), bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), shingles, more], names=["id", "shingles", "more"])

    return docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(sets, "id long, shingles array<long>, more binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets reach ``percent`` of their union."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(one, "a").join(two, "b").where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, rows: int = 6) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text, ...).

    Two documents are linked if their sets of distinct ``width``-word
    shingles (A-Z lower-cased; a shorter text is one shingle) share at least
    ``percent`` of their union.  ``component_id`` is the smallest ``doc_id``
    reachable over links, and ``kept`` marks the document that has it.

    Texts that are NULL, empty or without words are linked with nothing.
    Rows without a ``doc_id`` keep a NULL component and count as kept.
    Repeated rows are returned as often as they come.  Rows that share a
    ``doc_id`` but not the text count as versions of one document when links
    are followed.  Other columns are not read.
    """
    profiles = stage(profile_texts(docs, width), "profiles")
    linked = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal_sets = ["n_shingles", "set_a", "set_b"]
    lowest = linked.groupBy(*equal_sets).agg(F.min("doc_id").alias("id"))
    heads = linked.join(lowest.select(F.col("id").alias("doc_id"), *equal_sets), ["doc_id", *equal_sets], "left_semi").dropDuplicates(["doc_id", *equal_sets])
    classes = stage(heads.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "signature", F.col("doc_id").alias("component")), "classes")

    first = stage(candidate_pairs(classes, percent, rows, hubs_only=True), "pairs")
    similar = first.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(similar.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
    sets = stage(shingle_sets(texts, width).dropDuplicates(["id", "shingles"]), "sets")
    joined = connected_components(confirmed(first, sets, percent))

    # The fewer classes left carry two signatures, which halves the pairs that pass without being links.
    longer = classes.drop("component").join(sets.select("id", F.size("shingles").cast("long").alias("n"), "more").dropDuplicates(["id", "n"]), ["id", "n"])
    grouped = longer.select("id", "n", F.concat("signature", "more").alias("signature")).join(joined.withColumnRenamed("node", "id"), "id", "left")
    grouped = stage(grouped.withColumn("component", F.coalesce("component", "id")), "classes")
    rest = confirmed(candidate_pairs(grouped, percent, rows, hubs_only=False, size=2 * SIGNATURE_SIZE), sets, percent)
    known = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    component = connected_components(known.unionByName(rest)).withColumnRenamed("node", "id")

    groups = lowest.join(component, "id", "left").select(*equal_sets, F.coalesce("component", "id").alias("component_id"))
    result = profiles.drop("signature").join(groups, equal_sets, "left")
    component_id = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    component_id = F.when(F.col("doc_id").isNotNull(), component_id)
    return result.select("doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 3-word shingles, 85 % of the union."""
    return near_duplicates(read_table(spark, root, "documents"), width=3, percent=85, rows=8)
