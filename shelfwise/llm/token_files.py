"""Token-id files in ORC: integer runs, row indexes and Bloom filters on document ids.

Documents are dealt out by ranges of ``doc_id`` and tokenized in that order,
so each file holds one range and its stripes rise in ``doc_id``.  ORC packs
the ids by run-length encoding, and its stripe statistics, row indexes and
Bloom filters let a reader skip to single documents.  Stripes are read in
parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.hashing import text_slices
from shelfwise.llm.staging import read_table
from shelfwise.llm.word_batches import WordCache, ranges, space_separated
from shelfwise.session import new_run_dir

END_ID = 2
# White space before a space is one piece for the tokenizer, so such texts are not cut at spaces.
SPACE_RUN = r"[\s\x{b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}] "
# New words that are handed to the tokenizer as one text, since each call and each text costs time.
JOINED_WORDS = 50


class ByteLevelEncoder:
    """Ids of whole texts under a byte-level BPE tokenizer (its JSON definition) whose pieces never cross into a space."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        # A space is the byte-level letter "\u0120"; only the first piece of a word holds one.
        self._openers = frozenset(i for piece, i in self._tokenizer.get_vocab().items() if piece.startswith("\u0120"))
        self._words = WordCache(self._word_ids)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str], first: list[bool]) -> list[list[int]]:
        """Ids of each word, with the space before it unless it is a text's ``first``."""
        found: list[list[int]] = [[]] * len(words)
        # The tokenizer joins white space, so words that are empty or end in it are encoded apart.
        inner = [k for k, (word, f) in enumerate(zip(words, first)) if not f and word and word[-1].isprintable()]
        apart = np.ones(len(words), bool)
        apart[inner] = False
        groups = [inner[k : k + JOINED_WORDS] for k in range(0, len(inner), JOINED_WORDS)]
        for group, ids in zip(groups, self._ids([" " + " ".join([words[k] for k in group]) for group in groups])):
            cuts = [at for at, i in enumerate(ids) if i in self._openers]
            if len(cuts) == len(group) and cuts[0] == 0:
                for k, a, b in zip(group, cuts, [*cuts[1:], len(ids)]):
                    found[k] = ids[a:b]
            else:
                apart[group] = True
        rest = np.flatnonzero(apart).tolist()
        for k, ids in zip(rest, self._ids([words[k] if first[k] else f" {words[k]}" for k in rest])):
            found[k] = ids
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids of each text), each text closed by ``END_ID``; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, SPACE_RUN)
        words = space_separated(pc.if_else(whole, "", texts))
        flat, starts, lengths = self._words(words)
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        apart = self._ids(texts.filter(whole).to_pylist()) if len(rows) else []
        apart_lengths = np.fromiter(map(len, apart), np.int64, len(apart))
        starts[words.bounds[rows]] = len(flat) + np.cumsum(apart_lengths) - apart_lengths
        lengths[words.bounds[rows]] = apart_lengths
        flat = np.concatenate([flat, *(np.array(ids, np.int32) for ids in apart), np.array([END_ID], np.int32)])
        starts = np.insert(starts, words.bounds[1:], len(flat) - 1)
        lengths = np.insert(lengths, words.bounds[1:], 1)
        return flat[ranges(starts, lengths)], np.add.reduceat(lengths, words.bounds[:-1] + np.arange(len(texts)))


@lru_cache(maxsize=2)
def byte_level_encoder(definition: str) -> ByteLevelEncoder:
    """One encoder per Python worker and tokenizer, with its word cache."""
    return ByteLevelEncoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of each row's ``text`` to ORC files under ``path``, in ascending ``doc_id`` order.

    Columns: doc_id, part (number of the file's range), start (ids of earlier
    documents in the same part) and ids, which end in ``END_ID``.  A NULL
    text counts as empty.  Rows without a ``doc_id`` come first; rows that
    share one follow each other in the order of their texts.  The file
    ``tokenizer`` is read here and sent to the tasks.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = byte_level_encoder(definition), 0, TaskContext.get().partitionId()
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids, lengths = encoder(texts)
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                columns = [batch.column(0).slice(first, len(texts)), pa.array(np.full(len(texts), part, np.int32)), pa.array(before + bounds[:-1])]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))], names=["doc_id", "part", "start", "ids"])
                before += int(bounds[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(encode, "doc_id long, part int, start long, ids array<int>")
    written.write.option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", "1000").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of the files under ``path``; ``start`` counts the ids of all documents before.

    Filters on ``doc_id`` reach the files' indexes and Bloom filters.
    """
    rows = spark.read.schema("doc_id long, part int, start long, ids array<int>").orc(path)
    totals = rows.groupBy("part").agg(F.max(F.col("start") + F.size("ids")).alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = totals.select("part", before.alias("offset"))
    # One row per file written, so the offsets are small at any size of text.
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the CRC-32 is over the ids as little-endian 32-bit numbers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.column(2).offsets.to_numpy()
            ids = batch.column(2).values.to_numpy().astype("<u4")
            sums = np.fromiter((zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])), np.int64, len(batch))
            columns = [batch.column(0), batch.column(1), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "ids").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize the ``documents`` table into ORC files and return the digest of each document read back.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_digests(read_token_files(spark, path))
