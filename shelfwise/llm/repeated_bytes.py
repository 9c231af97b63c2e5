"""Removing every byte run that repeats earlier text exactly, over all documents.

Rolling hashes parse each text into overlapping phrases: every 100-byte
string is led by the 32-byte string in it with the smallest hash, and the
consecutive strings with the same leader form one phrase.  The parse depends
on the bytes alone, so repeated text falls into the same phrases wherever it
stands.

The dictionary of distinct phrases keeps each one's first place in the
corpus; later copies of a phrase repeat it whole, so highly repetitive text
costs one entry.  Only where several different phrases share a leader are
they compared further: first in blocks of a few strings that lie equally far
from the leader, and where such blocks agree in part, string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import hashing as H
from shelfwise.llm.staging import read_table, stage
from shelfwise.llm.word_batches import ranges

LENGTH = 100
LEADER = 32
# Strings of a phrase that are compared together.
BLOCK = 8
# A phrase's place is one number, which keeps its rows short and sorts by the first:
# 256 * 256 * its first start + 256 * its number of starts + bytes from there to the leader.
AT, STARTS = "place div 65536", "place div 256 % 256"


def parse_phrases(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(text number, leader hash, phrase hash, place) of each phrase.

    A phrase covers its starts and the ``LENGTH`` bytes from each of them.
    """
    data, starts = H.joined_bytes(texts)
    n = len(data) - LENGTH
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    at = np.arange(len(data) - LEADER + 1)
    grams = H.range_hashes(data, at, at + LEADER)
    # Half of each number is the hash, half the place, so that ties fall to the first whatever stands around.
    half = np.uint64(32)
    lowest = (grams >> half << half) | at.astype(np.uint64)
    width, window = 1, LENGTH - LEADER + 1
    while width < window:
        step = min(width, window - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    leader = (lowest[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    room = np.maximum(np.diff(starts) - 1 - LENGTH + 1, 0)  # starts within each text
    begin = ranges(starts[:-1], room)
    owner = np.repeat(np.arange(len(texts)), room)
    leader = leader[begin]
    new = np.ones(len(begin), bool)
    new[1:] = (leader[1:] != leader[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(begin)))
    low, lead = begin[first], leader[first]
    phrase = H.mix(H.range_hashes(data, low, low + count - 1 + LENGTH) + (lead - low).astype(np.uint64))
    return owner[first], grams[lead].view(np.int64), phrase.view(np.int64), (low - starts[owner[first]] << 16) + (count << 8) + lead - low


def phrases(docs: DataFrame) -> DataFrame:
    """(doc_id, leader, phrase, place) for every phrase of every text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(1)):
                owner, *columns = parse_phrases(texts)
                ids = batch.column(0).slice(first, len(texts)).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["doc_id", "leader", "phrase", "place"])

    return docs.mapInArrow(parse, "doc_id long, leader long, phrase long, place long")


def phrase_blocks(docs: DataFrame) -> DataFrame:
    """(leader, phrase, doc_id, place, strings): the phrases at the places in ``checks`` of ``docs``, cut into blocks.

    A block is a smaller phrase of up to ``BLOCK`` starts.  It is led by the
    bytes that all strings at these distances from the old leader have in
    common.  ``strings`` holds a hash of each of its 100-byte strings.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in H.text_slices(batch.column(1)):
                data, starts = H.joined_bytes(texts)
                checks = batch.column(2).slice(first, len(texts))
                owner = np.repeat(np.arange(len(texts)), np.diff(checks.offsets.to_numpy()))
                place = checks.flatten().to_numpy()
                at, count, ahead = place >> 16, place >> 8 & 255, place & 255
                low = starts[owner] + at
                inside = low + count - 1 + LENGTH < starts[owner + 1]  # another text under the same doc_id may be shorter
                owner, low, count, ahead = owner[inside], low[inside], count[inside], ahead[inside]
                nearest = (ahead - count + 1) // BLOCK
                n_blocks = ahead // BLOCK - nearest + 1
                of = np.repeat(np.arange(len(low)), n_blocks)
                block = ranges(nearest, n_blocks)
                lead = (low + ahead)[of]
                core = lead - block * BLOCK
                begin, end = np.maximum(low[of], core - BLOCK + 1), np.minimum((low + count)[of], core + 1)
                leader = H.mix(H.range_hashes(data, core, core - BLOCK + 1 + LENGTH) + block.astype(np.uint64))
                phrase = H.mix(H.range_hashes(data, begin, end - 1 + LENGTH) + (lead - begin).astype(np.uint64))
                each = ranges(begin, end - begin)
                bounds = np.concatenate([[0], np.cumsum(end - begin)])
                strings = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(H.range_hashes(data, each, each + LENGTH).view(np.int64)))
                ids = batch.column(0).slice(first, len(texts)).take(pa.array(owner[of]))
                columns = [pa.array(leader.view(np.int64)), pa.array(phrase.view(np.int64)), ids, pa.array((begin - starts[owner[of]] << 16) + (end - begin << 8)), strings]
                yield pa.RecordBatch.from_arrays(columns, names=["leader", "phrase", "doc_id", "place", "strings"])

    return docs.mapInArrow(cut, "leader long, phrase long, doc_id long, place long, strings array<long>")


def _dictionary(phrases: DataFrame) -> DataFrame:
    """Each distinct phrase at its first place."""
    first = phrases.groupBy("leader", "phrase").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    return first.select("leader", "phrase", "first.*")


def _copies(phrases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(doc_id, at, starts) of the ``phrases`` that stand at their first place before."""
    first = dictionary.select("leader", "phrase", F.col("doc_id").alias("first_doc"), F.col("place").alias("first_place"))
    return phrases.join(first, ["leader", "phrase"]).where("doc_id <> first_doc OR place <> first_place").selectExpr("doc_id", f"{AT} AS at", f"{STARTS} AS starts")


def _sharing_leaders(phrases: DataFrame) -> DataFrame:
    """The ``phrases`` whose leader more than one row has.

    The leaders are written first.  Both sides of the join are then plain
    tables, and adaptive execution can split the rows of a very common leader.
    """
    several = phrases.groupBy("leader").agg(F.count("*").alias("n")).where("n > 1").select("leader")
    return phrases.join(stage(several, "leaders").hint("merge"), "leader")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs): (at, length) of runs whose every 100-byte string starts earlier too; runs may overlap."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = stage(_sharing_leaders(phrases(texts)), "phrases")
    dictionary = stage(_dictionary(found), "dictionary")

    checks = _sharing_leaders(dictionary).groupBy("doc_id").agg(F.collect_list("place").alias("checks"))
    blocks = stage(phrase_blocks(texts.join(checks, "doc_id")), "blocks")
    block_dictionary = stage(_dictionary(blocks), "block-dictionary")

    # Most blocks need no further comparison, so the hashes of their strings are not written again.
    compared = _sharing_leaders(block_dictionary).join(blocks, ["leader", "phrase", "doc_id", "place"])
    strings = stage(compared.select("doc_id", "place", F.posexplode("strings").alias("k", "string")).select("string", "doc_id", (F.expr(AT) + F.col("k")).alias("at")), "strings")
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    single = strings.join(stage(earliest.drop("n"), "shared-strings").hint("merge"), "string").where("doc_id <> first.doc_id OR at <> first.at").select("doc_id", "at", F.lit(1).alias("starts"))

    copies = _copies(found, dictionary).unionByName(_copies(blocks, block_dictionary)).unionByName(single)
    run = F.struct("at", (F.col("starts") + LENGTH - 1).cast("long").alias("length"))
    return copies.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_bytes) for each row of ``docs`` (doc_id, text, ...).

    Texts count as UTF-8 bytes, NULL as none.  A byte goes if a 100-byte
    string over it also starts earlier: in a smaller ``doc_id``, or before in
    the same document.  ``n_spans`` counts the removed runs.  Rows without a
    ``doc_id`` have no place in that order and stay whole; rows that share
    one count as one document, whose repeated rows are no copies of each other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows, out = batch.slice(first, 1000), []
                data, starts = H.joined_bytes(rows.column(1))
                runs = rows.column(2)
                bounds = runs.offsets.to_numpy()
                at, length = (c.to_numpy() for c in runs.flatten().flatten())
                at_row = bounds - bounds[0]
                for i in range(len(rows)):
                    text = data[starts[i] : starts[i + 1] - 1]
                    cover = np.zeros(len(text) + 1, np.int32)
                    a, b = at[at_row[i] : at_row[i + 1]], length[at_row[i] : at_row[i + 1]]
                    np.add.at(cover, np.minimum(a, len(text)), 1)
                    np.add.at(cover, np.minimum(a + b, len(text)), -1)
                    gone = np.cumsum(cover[:-1]) > 0
                    spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1))
                    out.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    keyed = docs.select(F.col("doc_id").cast("long"), "text").join(stage(repeated_runs(docs), "runs"), "doc_id", "left")
    runs = F.coalesce("runs", F.array().cast("array<struct<at: bigint, length: bigint>>"))
    return keyed.select("doc_id", "text", runs.alias("runs")).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What ``drop_repeated_bytes`` leaves of the ``documents`` table, its bytes as a SHA-256."""
    kept = drop_repeated_bytes(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
