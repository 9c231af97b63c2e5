"""Removing paragraphs that repeat across documents, by MinHash banding.

Texts are cut into paragraphs at places that the words themselves choose
(the smallest 3-word hash of each run of words), not at line breaks.  A
passage pasted into the middle of other text is therefore cut at the same
places wherever it stands, and its inner paragraphs come out equal.

A paragraph's bands are the smallest MinHash values of its shingles, as many
as it takes for any two paragraphs at the threshold to share one.  Equal
paragraphs need no further check; the others are checked by the exact Jaccard
similarity of their sets: first against one paragraph of the band, then
against those that this left in other clusters.  Components of the links form
clusters, and each cluster stays only in its smallest ``doc_id``.

Paragraphs seldom end where a repeated passage ends.  So runs of ``RUN_WORDS``
words are compared too: first those that begin at close, content-chosen
places, then, around the ends of what these found, those that begin at every
word.  Together they cover a repeated passage from its first word to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm import hashing as H
from shelfwise.llm.components import connected_components
from shelfwise.llm.staging import read_table, stage

SHINGLE_WORDS = 5
# Any run of this many words holds a cut; the mean paragraph has about half as many words.
CUT_WINDOW = 40
# Shorter paragraphs are stock phrases rather than passages and are only removed inside a removed run.
LEAST_WORDS = 8
# Words of a compared run, and the most words from one compared run's start to the next.
# A passage of RUN_WORDS + RUN_STEP or more words always holds a compared run.
RUN_WORDS = 20
RUN_STEP = 16
# A band's paragraphs are compared with this many of them, this often, before those still apart are compared in pairs.
HUBS = 16
HUB_TURNS = 2


def paragraph_bounds(hashes: np.ndarray, first_word: np.ndarray, window: int = CUT_WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """First word of each paragraph (and the end), and each text's first paragraph (and the end)."""
    starts = [first_word[:-1][np.diff(first_word) > 0]]
    if len(hashes) >= window:
        second, third = (np.append(hashes[k:], np.zeros(k, np.uint64)) for k in (1, 2))
        ends = first_word[1:]
        second[ends - 1] = third[ends - 1] = third[ends - 2] = 0  # words of the next text have no say
        local = H.mix(hashes + H.mix(second + H.mix(third)))
        bits = np.uint64(int(len(local)).bit_length())
        lowest = (local >> bits << bits) | np.arange(len(local), dtype=np.uint64)
        at = np.uint64((1 << int(bits)) - 1)
        width = 1
        while width < window:  # the smallest value of each run of `window`, by doubling
            step = min(width, window - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        begin = np.arange(len(lowest))
        inside = np.searchsorted(first_word, begin, side="right") == np.searchsorted(first_word, begin + window - 1, side="right")
        starts.append((lowest[inside] & at).astype(np.int64))
    bounds = np.append(np.unique(np.concatenate(starts)), len(hashes))
    return bounds, np.searchsorted(bounds, first_word)


class _Runs:
    """Hashes of the runs of ``RUN_WORDS`` words that begin at each word of a slice of texts."""

    def __init__(self, hashes: np.ndarray, first_word: np.ndarray) -> None:
        self.words, self.first_word = hashes, first_word
        at = np.arange(max(0, len(hashes) - RUN_WORDS + 1))
        self.keys = H.run_hashes(hashes, at, at + RUN_WORDS).view(np.int64)

    def of(self, text: int) -> tuple[int, np.ndarray]:
        """First word of a text, and the hashes of its runs."""
        low, high = int(self.first_word[text]), int(self.first_word[text + 1])
        return low, self.keys[low : max(low, high - RUN_WORDS + 1)]

    def starts(self) -> np.ndarray:
        """Words at which the first compared runs begin; equal passages have equal ones."""
        at = paragraph_bounds(self.words, self.first_word, RUN_STEP)[0][:-1]
        return at[at + RUN_WORDS <= self.first_word[np.searchsorted(self.first_word, at, side="right")]]


def _spread(marks: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """``size`` places, True from ``before`` places before each marked one up to ``after`` places after its start."""
    at = np.flatnonzero(marks)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.maximum(at - before, 0), 1)
    np.add.at(change, np.minimum(at + after, size), -1)
    return np.cumsum(change[:-1]) > 0


class _Paragraphs:
    """The paragraphs of a slice of texts, with their shingle sets."""

    def __init__(self, texts: pa.Array) -> None:
        self.hashes, self.begin, self.end, self.first_word = H.words(texts, fold_case=True)
        self.bounds, self.first = paragraph_bounds(self.hashes, self.first_word)
        self.values, self.sets = H.distinct(*H.shingles(self.hashes, self.bounds, SHINGLE_WORDS))
        self.prints = H.set_fingerprints(self.values, self.sets)[0]
        self.words = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))


def paragraph_bands(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, paragraph, n, bits, bands): one row per paragraph of ``LEAST_WORDS`` or more words.

    ``n`` counts its distinct shingles, and ``bands`` holds the smallest of
    their hashes: one more than ``percent`` allows to be missing from a similar
    paragraph.  Each bit of ``bits`` is the parity of a 64th of the shingles.
    """

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(1)):
                p = _Paragraphs(texts)
                long = np.flatnonzero(p.words >= LEAST_WORDS)
                owner = batch.column(0).slice(first, len(texts)).take(pa.array(p.owner[long]))
                bits = np.bitwise_xor.reduceat(np.uint64(1) << (p.values & np.uint64(63)), p.sets[:-1]) if len(p.words) else p.values
                n = np.diff(p.sets)[long]
                ends = np.append(0, np.cumsum(n * (100 - percent) // 100 + 1))
                at = np.arange(ends[-1]) + np.repeat(p.sets[long] - ends[:-1], np.diff(ends))
                lowest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(p.values[at].view(np.int64)))
                columns = [owner, pa.array(p.prints[long]), pa.array(n, pa.int32()), pa.array(bits[long].view(np.int64)), lowest]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "paragraph", "n", "bits", "bands"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(bands, "doc_id long, paragraph long, n int, bits long, bands array<long>")


def _paragraph_sets(docs: DataFrame) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in H.text_slices(batch.column(0)):
                p = _Paragraphs(texts)
                shingles = pa.ListArray.from_arrays(pa.array(p.sets, pa.int32()), pa.array(p.values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(p.prints), shingles], names=["paragraph", "shingles"])

    return docs.select("text").mapInArrow(sets, "paragraph long, shingles array<long>")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose shingles share ``percent`` of their union."""
    both = F.size(F.array_intersect("one", "two"))
    return (
        pairs.join(sets.select(F.col("paragraph").alias("a"), F.col("shingles").alias("one")), "a")
        .join(sets.select(F.col("paragraph").alias("b"), F.col("shingles").alias("two")), "b")
        .where(100 * both >= percent * (F.size("one") + F.size("two") - both))
        .select("a", "b")
    )


def _meeting(members: DataFrame, others: DataFrame, percent: int, how: str, condition: str) -> DataFrame:
    """Join ``members`` and ``others`` (band, left, paragraph, n, bits, ...) that share a band and may reach ``percent``, as columns ending in _a and _b.

    From the first shingle that two sets share, they have no more in common
    than either has ``left``; and they differ in at least as many shingles as
    their ``bits`` differ in places.  So no pair that reaches ``percent`` is lost.
    """
    one, two = (rows.select(*[F.col(c).alias(f"{c}_{side}") for c in rows.columns]) for rows, side in ((members, "a"), (others, "b")))
    fits = f"{100 + percent} * least(left_a, left_b) >= {percent} * (n_a + n_b) AND {100 + percent} * bit_count(bits_a ^ bits_b) <= {100 - percent} * (n_a + n_b)"
    return one.join(two, F.expr(f"band_a = band_b AND {condition} AND {fits}"), how)


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """(band, left, paragraph): as many of each set's rarest shingles as it takes for similar sets to share one.

    ``left`` counts the set's shingles from this one on, rarest first.

    Variants of one text have most shingles in common, so that by those all
    would meet; by the rare ones only variants with the same changes do.
    """
    each = sets.select("paragraph", F.explode("shingles").alias("band"))
    ranked = each.join(each.groupBy("band").agg(F.count("*").alias("held")), "band").groupBy("paragraph").agg(F.sort_array(F.collect_list(F.struct("held", "band"))).alias("all"))
    least = F.expr(f"slice(all, 1, size(all) * {100 - percent} div 100 + 1)")
    placed = ranked.select("paragraph", F.size("all").alias("n"), F.posexplode(least).alias("at", "rare"))
    return placed.where("rare.held > 1").select("rare.band", (F.col("n") - F.col("at")).alias("left"), "paragraph")


def _similar_paragraphs(rows: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """(paragraph, component) of all unequal paragraphs of ``rows`` (see ``paragraph_bands``) that are linked."""
    members = rows.select(F.posexplode("bands").alias("at", "band"), "paragraph", "n", "bits").select("band", (F.col("n") - F.col("at")).alias("left"), "paragraph", "n", "bits")
    shared = stage(members.groupBy("band").agg(F.min("paragraph").alias("low"), F.max("paragraph").alias("high")).where("low < high").select("band"), "shared")
    found = stage(members.join(shared, "band").distinct(), "bands")
    near = _meeting(found, found, percent, "left_semi", "paragraph_a <> paragraph_b")
    near = stage(near.select(*[F.col(f"{c}_a").alias(c) for c in found.columns]), "near")

    wanted = stage(near.select("paragraph").distinct(), "wanted")
    carriers = stage(rows.join(wanted, "paragraph").groupBy("paragraph").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "carriers")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(carriers, "doc_id", "left_semi")
    sets = stage(_paragraph_sets(texts).join(wanted, "paragraph", "left_semi").dropDuplicates(["paragraph"]), "sets")

    near = stage(_rarest(sets, percent).join(near.select("paragraph", "n", "bits").distinct(), "paragraph"), "rare")
    similar = clusters = None
    for turn in range(HUB_TURNS + 1):
        placed = near.withColumn("component", F.col("paragraph"))
        if clusters is not None:
            placed = near.join(clusters.withColumnRenamed("node", "paragraph"), "paragraph", "left").withColumn("component", F.coalesce("component", "paragraph"))
        if turn < HUB_TURNS:
            # Hubs come from different clusters and are drawn anew, so that one odd paragraph is not the hub of all.
            drawn = placed.groupBy("band", "component").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "band", "paragraph").alias("draw"), "left", "paragraph", "n", "bits")).alias("hub"))
            first = drawn.withColumn("place", F.row_number().over(Window.partitionBy("band").orderBy("hub.draw", "component"))).where(f"place <= {HUBS}")
            pairs = _meeting(placed, first.select("band", "component", "hub.left", "hub.paragraph", "hub.n", "hub.bits"), percent, "inner", "component_a <> component_b")
        else:
            pairs = _meeting(placed, placed, percent, "inner", "component_a < component_b")
        pairs = pairs.select(F.least("paragraph_a", "paragraph_b").alias("a"), F.greatest("paragraph_a", "paragraph_b").alias("b")).distinct()
        more = stage(_alike(pairs, sets, percent), "similar")
        if clusters is None or not more.isEmpty():
            similar = more if similar is None else similar.unionByName(more)
            clusters = connected_components(similar)
    return clusters.select(F.col("node").alias("paragraph"), "component").unionByName(clusters.select(F.col("component").alias("paragraph"), "component").distinct())


def repeated_paragraphs(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, paragraphs): fingerprints of each document's paragraphs that an earlier document holds too."""
    rows = stage(paragraph_bands(docs, percent), "paragraphs")
    clusters = _similar_paragraphs(rows, docs, percent)
    reach = rows.groupBy("paragraph").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).join(clusters, "paragraph", "left")
    reach = stage(reach.where("low < high OR component IS NOT NULL").withColumn("component", F.coalesce("component", "paragraph")), "reach")
    keeper = reach.groupBy("component").agg(F.min("low").alias("keeper"))
    # Written first, so that the rows of a very common paragraph can be split in the join.
    later = stage(reach.join(keeper, "component").where("high > keeper").select("paragraph", "keeper"), "later")
    return rows.select("doc_id", "paragraph").join(later, "paragraph").where("doc_id > keeper").groupBy("doc_id").agg(F.collect_set("paragraph").alias("paragraphs"))


def _run_starts(docs: DataFrame) -> DataFrame:
    """(doc_id, run): the runs that begin at content-chosen places."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(1)):
                hashes, _, _, first_word = H.words(texts, fold_case=True)
                r = _Runs(hashes, first_word)
                at = r.starts()
                owner = np.searchsorted(first_word, at, side="right") - 1
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)).take(pa.array(owner)), pa.array(r.keys[at])], names=["doc_id", "run"])

    return docs.mapInArrow(runs, "doc_id long, run long")


def _runs_near(docs: DataFrame, known: DataFrame, ends_only: bool) -> DataFrame:
    """(doc_id, run) around the ``known`` runs (doc_id, run) of each text.

    With ``ends_only``, those known runs that have a word not covered by any
    of them within reach; otherwise all runs that begin within ``RUN_STEP``
    words of a known one.
    """

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(1)):
                hashes, _, _, first_word = H.words(texts, fold_case=True)
                r, rows = _Runs(hashes, first_word), batch.slice(first, len(texts))
                found = [np.zeros(0, np.int64)]
                for i in range(len(texts)):
                    low, keys = r.of(i)
                    marks = np.isin(keys, rows.column(2)[i].values.to_numpy())
                    if ends_only:
                        open_words = ~_spread(marks, 0, RUN_WORDS, int(first_word[i + 1]) - low)
                        marks &= _spread(open_words, RUN_WORDS + RUN_STEP, RUN_STEP + 1, len(open_words))[: len(keys)]
                    else:
                        marks = _spread(marks, RUN_STEP, RUN_STEP + 1, len(keys))
                    found.append(np.unique(keys[marks]))
                owner = np.repeat(np.arange(len(texts)), [len(x) for x in found[1:]])
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(owner)), pa.array(np.concatenate(found))], names=["doc_id", "run"])

    lists = known.groupBy("doc_id").agg(F.collect_set("run").alias("known"))
    return docs.join(lists, "doc_id").select("doc_id", "text", "known").mapInArrow(near, "doc_id long, run long")


def _shared_runs(runs: DataFrame) -> DataFrame:
    """(doc_id, run, low): the ``runs`` (doc_id, run) that several documents hold, with the smallest of these."""
    # Written first, so that the rows of a very common run can be split in the join.
    shared = stage(runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high"), "shared")
    return stage(runs.join(shared, "run").select("doc_id", "run", "low"), "runs")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs): hashes of each document's runs of ``RUN_WORDS`` words that an earlier document holds too."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    some = _shared_runs(_run_starts(texts))
    repeated = some.where("doc_id > low").select("doc_id", "run")
    ends = stage(_runs_near(texts, repeated, ends_only=True).select("run").distinct(), "ends")
    more = _shared_runs(_runs_near(texts, some.join(ends, "run").select("doc_id", "run"), ends_only=False))
    return repeated.unionByName(more.where("doc_id > low").select("doc_id", "run")).groupBy("doc_id").agg(F.collect_set("run").alias("runs"))


def drop_repeated_paragraphs(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with repeated paragraphs cut out of ``text``, and n_words, n_removed (words) added.

    A paragraph is removed where an earlier document (smaller ``doc_id``) has
    an equal one, or one whose 5-word shingles (A-Z lower-cased) share
    ``percent`` of the union.  A passage of ``RUN_WORDS + RUN_STEP`` or more
    words that an earlier document has word for word goes whole, wherever it
    begins and ends.  Repeats within one document stay.  Short paragraphs go
    only between two removed ones.  White space around a
    removed run shrinks to what stood before it.  NULL texts stay NULL with
    counts of 0; rows without a ``doc_id`` stay as they are; repeated rows get
    the same result.  An ``n_words`` or ``n_removed`` column that ``docs``
    already has is replaced; all others pass through.
    """
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    repeated = repeated_paragraphs(docs, percent).select(F.col("doc_id").alias("_of"), F.col("paragraphs").alias("_repeated"))
    runs = repeated_runs(docs).select(F.col("doc_id").alias("_of"), F.col("runs").alias("_runs"))
    text_at, extra = names.index("text"), len(names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(text_at)):
                rows = batch.slice(first, len(texts))
                p = _Paragraphs(texts)
                r = _Runs(p.hashes, p.first_word)
                data, starts = H.joined_bytes(texts)
                out, removed = texts.to_pylist(), np.zeros(len(texts), np.int64)
                for i, (repeats, runs) in enumerate(zip(rows.column(extra).to_pylist(), rows.column(extra + 1))):
                    if not repeats and not runs.is_valid:
                        continue
                    low, high = int(p.first[i]), int(p.first[i + 1])
                    drop = np.isin(p.prints[low:high], np.array(repeats or [], np.int64)) & (p.words[low:high] >= LEAST_WORDS)
                    short = p.words[low:high] < LEAST_WORDS
                    drop[1:-1] |= short[1:-1] & drop[:-2] & drop[2:]
                    gone = np.repeat(drop, p.words[low:high])
                    word, keys = r.of(i)
                    if runs.is_valid:
                        gone |= _spread(np.isin(keys, runs.values.to_numpy()), 0, RUN_WORDS, len(gone))
                    pieces, at = [], int(starts[i])
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)) + word
                    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                        pieces.append(data[at : p.begin[a]].tobytes())
                        at = int(p.begin[b]) if b < word + len(gone) else int(p.end[b - 1])
                        removed[i] += b - a
                    pieces.append(data[at : starts[i + 1] - 1].tobytes())
                    out[i] = b"".join(pieces).decode("utf-8", "surrogatepass")
                columns = [rows.column(k) for k in range(extra)]
                columns[text_at] = pa.array(out, texts.type)
                counts = np.add.reduceat(np.append(p.words, 0), p.first[:-1]) * (np.diff(p.first) > 0)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts), pa.array(removed)], names=[*names, "n_words", "n_removed"])

    rows = docs.select(F.struct(*names).alias("_row"), F.col("doc_id").cast("long").alias("_of"))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return rows.join(repeated, "_of", "left").join(runs, "_of", "left").select("_row.*", "_repeated", "_runs").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of the ``documents`` table with repeated paragraphs removed."""
    return drop_repeated_paragraphs(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "n_words", "n_removed", "text")
