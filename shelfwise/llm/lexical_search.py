"""Ranked word search over all documents by Block-Max MaxScore.

The documents are dealt to shards, each with its own posting lists, cut into
packed blocks that carry bounds of their scores.  For each query, lists whose
bounds together cannot reach the worst result kept so far are not essential:
only documents of the other lists are candidates.  The bounds of the blocks
then reject candidates before a block of a list that is not essential is
unpacked.  Each task keeps the best results of its shards, and the best of all
tasks are merged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.blocks import group_bounds, whole_groups
from shelfwise.llm.staging import read_table, stage

SHARD_DOCUMENTS = 1 << 14
BLOCK_POSTINGS = 128
# Text of the queries that are answered together, in bytes.
QUERY_BYTES = 1 << 23
# Weight of a document's length in its scores, in percent.
LENGTH_SHARE = 25

_TERMS = re.compile(rb"[0-9a-z\x80-\xff]+")
_SHARD = "shard long, term int, last int, postings int, terms long, most long, least long, documents binary, counts binary"


def find_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of digits, letters and all characters beyond ASCII, A-Z lower-cased."""
    return _TERMS.findall(text.lower())


def _pack(values: np.ndarray) -> bytes:
    """Non-negative or any 64-bit numbers in the narrowest of 1, 2, 4 or 8 bytes each."""
    low, high = (int(values.min()), int(values.max())) if len(values) else (0, 0)
    width = next((w for w in (1, 2, 4) if 0 <= low and high < 1 << 8 * w), 8)
    return values.astype(f"<{'u' if width < 8 else 'i'}{width}").tobytes()


def _unpack(data: bytes, count: int) -> np.ndarray:
    width = len(data) // max(count, 1)
    return np.frombuffer(data, f"<{'u' if width < 8 else 'i'}{width}").astype(np.int64) if count else np.zeros(0, np.int64)


def _shard_rows(shard: int, ids: list[int], lengths: list[int], sizes: list[int], terms: list[int], counts: list[int]) -> pa.RecordBatch:
    """One row with the shard's documents, shortest first, and one for each block of each term's list."""
    length = np.array(lengths, np.int64)
    by_length = np.argsort(length, kind="stable")
    length = length[by_length]
    number = np.empty(len(ids), np.int64)
    number[by_length] = np.arange(len(ids))
    document = np.repeat(number, sizes)
    term, count = np.array(terms, np.int64), np.array(counts, np.int64)
    order = np.lexsort((document, term))
    document, term, count = document[order], term[order], count[order]
    lists = np.flatnonzero(np.diff(term, prepend=-1))
    edges = np.append(lists, len(term))
    cuts = [first for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()) for first in range(a, b, BLOCK_POSTINGS)] + [len(term)]
    rows = [(shard, -1, len(ids), len(ids), int(length.sum()), 0, 0, _pack(np.array(ids, np.int64)[by_length]), _pack(length))]
    for a, b in zip(cuts[:-1], cuts[1:]):
        gaps = np.diff(document[a:b], prepend=0)
        rows.append((shard, int(term[a]), int(document[b - 1]), b - a, 0, int(count[a:b].max()), int(length[document[a]]), _pack(gaps), _pack(count[a:b])))
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in _SHARD.split(", ")])


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Posting blocks of the terms of ``vocabulary`` for all ``docs`` (doc_id, text).

    Term -1 holds each shard's document ids and lengths.  ``most`` and
    ``least`` are a block's highest count and smallest document length; no
    document in it can score more than one with both.  Documents are numbered
    by length, so those of a block are about equally long.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        held = ([], [], [], [], [])
        ids, lengths, sizes, terms, counts = held
        for batch in batches:
            for ident, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = find_terms(text.as_py())
                if not found:
                    continue
                tally = Counter(found)
                known = tally.keys() & vocabulary.keys()
                ids.append(ident)
                lengths.append(len(found))
                sizes.append(len(known))
                terms.extend(map(vocabulary.__getitem__, known))
                counts.extend(map(tally.__getitem__, known))
                if len(ids) == SHARD_DOCUMENTS:
                    yield _shard_rows(shard, *held)
                    shard += 1
                    for part in held:
                        part.clear()
        if ids:
            yield _shard_rows(shard, *held)

    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(index, _SHARD)


class _Shard:
    """The posting lists of one shard, and the bounds of their blocks."""

    def __init__(self, rows: pa.RecordBatch, documents: int, terms: int) -> None:
        term, self.last, self.postings, self.most, self.least = (rows.column(c).to_numpy() for c in ("term", "last", "postings", "most", "least"))
        self._gaps, self._counts = rows.column("documents"), rows.column("counts")
        self.ids = _unpack(self._gaps[0].as_py(), int(self.postings[0]))
        length = _unpack(self._counts[0].as_py(), int(self.postings[0]))
        share = lambda n: 100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // terms
        self.norm = share(length)
        self.bound = self.gain(self.most, share(self.least))
        edges = np.append(np.flatnonzero(np.diff(term, prepend=-2)), len(term))
        self.blocks = {int(term[a]): (int(a), int(b)) for a, b in zip(edges[:-1], edges[1:])}
        self.ceiling = {t: int(self.bound[a:b].max()) for t, (a, b) in self.blocks.items() if t >= 0}
        self._open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def gain(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What a term adds to a score before its weight; grows with the count, falls with the length."""
        return 1_000_000_000 * count // (1000 * count + 12 * norm)

    def block(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what its term adds to each; unpacked once."""
        if at not in self._open:
            n = int(self.postings[at])
            documents = np.cumsum(_unpack(self._gaps[at].as_py(), n))
            self._open[at] = documents, self.gain(_unpack(self._counts[at].as_py(), n), self.norm[documents])
        return self._open[at]

    def search(self, weights: dict[int, int], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of all that score at least ``floor``, or only the ``k`` best of them and their equals."""
        lists = sorted((w * self.ceiling[t], t, w) for t, w in weights.items() if w and t in self.ceiling)
        below = np.cumsum([0, *(bound for bound, _, _ in lists)])
        floor = max(floor, 1)
        scores = np.zeros(len(self.ids), np.int64)
        # Lists are opened from the highest bound down until the rest cannot reach the floor,
        # which rises to the k-th best partial score on the way.
        at = len(lists)
        while at and below[at] >= floor:
            at -= 1
            _, term, weight = lists[at]
            for block in range(*self.blocks[term]):
                documents, gains = self.block(block)
                scores[documents] += weight * gains
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        found = np.flatnonzero(scores)
        for rest in range(at - 1, -1, -1):
            _, term, weight = lists[rest]
            found = found[scores[found] + below[rest + 1] >= floor]
            first, end = self.blocks[term]
            place = first + np.searchsorted(self.last[first:end], found)
            inside = place < end
            bound = np.where(inside, weight * self.bound[np.minimum(place, end - 1)], 0)
            possible = scores[found] + bound + below[rest] >= floor
            found, place, inside = found[possible], place[possible], inside[possible]
            for block in np.unique(place[inside]).tolist():
                documents, gains = self.block(block)
                asked = found[place == block]
                slot = np.minimum(np.searchsorted(documents, asked), len(documents) - 1)
                scores[asked] += np.where(documents[slot] == asked, weight * gains[slot], 0)
        found = found[scores[found] >= floor]
        return found, scores[found]


def _answer(index: DataFrame, queries: dict[int, Counter[int]], k: int) -> DataFrame:
    """(query, doc_id, score): the ``k`` best documents of each query in each task's shards."""
    documents, terms = index.where("term = -1").agg(F.coalesce(F.sum("postings"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    holding = {r.term: r.n for r in index.where("term >= 0").groupBy("term").agg(F.sum("postings").alias("n")).collect()}
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}
    weighted = {q: {t: n * weight[t] for t, n in found.items() if t in weight} for q, found in queries.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in weighted}
        for rows in whole_groups(batches, 1):
            bounds = group_bounds(rows, 1).tolist()
            for a, b in zip(bounds[:-1], bounds[1:]):
                shard = _Shard(rows.slice(a, b - a), documents, terms)
                for query, asked in weighted.items():
                    ids, scores = best[query]
                    found, new = shard.search(asked, k, int(scores[-1]) if len(scores) == k else 0)
                    ids, scores = np.concatenate([ids, shard.ids[found]]), np.concatenate([scores, new])
                    order = np.lexsort((ids, -scores))[:k]
                    best[query] = ids[order], scores[order]
        for query, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_pydict({"query": pa.array([query] * len(ids), pa.int32()), "doc_id": ids, "score": scores})

    return index.repartition("shard").sortWithinPartitions("shard", "term", "last").mapInArrow(search, "query int, doc_id long, score long")


def _query_groups(items: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """(item_id, terms) of all ``items``, in groups of bounded size."""
    group, size = [], 0
    for ident, text in items.where("text IS NOT NULL").groupBy("item_id").agg(F.min("text")).orderBy("item_id").toLocalIterator():
        group.append((ident, find_terms(text.encode())))
        size += len(text)
        if size > QUERY_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of all ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    A term weighs more the fewer documents hold it, and adds more the more
    often and the shorter the document; terms repeated in an item count
    again.  Equal scores are ranked by ``doc_id``; documents without a common
    term are not returned.  Texts that are NULL or without terms take no part,
    nor do documents without an id.  Of items that share an id, the one with
    the smallest text counts.
    """
    kind = items.schema["item_id"].dataType
    ranked = docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    place = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for group in _query_groups(items):
        vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for _, found in group for t in found))}
        index = stage(index_documents(docs, vocabulary), "postings")
        found = _answer(index, {i: Counter(map(vocabulary.__getitem__, terms)) for i, (_, terms) in enumerate(group)}, k)
        names = docs.sparkSession.createDataFrame([(i, ident) for i, (ident, _) in enumerate(group)], f"query int, item_id {kind.simpleString()}")
        best = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        ranked = ranked.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents of the ``documents`` table that best match each item of ``benchmark``."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
