"""Counting greedy longest-match word pieces in linear time.

The vocabulary becomes a trie with failure links.  Each node knows how many
pieces are finished ("popped") when matching cannot go on below it, so a word
is counted in one pass over its bytes without building any piece.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.hashing import text_slices
from shelfwise.llm.staging import read_table
from shelfwise.llm.word_batches import WordCache, space_separated


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file; added special tokens are left out."""
    definition, alphabet = json.loads(Path(path).read_text(encoding="utf-8")), byte_alphabet()
    special = {t["content"] for t in definition["added_tokens"]}
    return [bytes(alphabet[c] for c in piece) for piece in definition["model"]["vocab"] if piece not in special]


class PieceCounter:
    """Number of pieces that longest-match-first tokenization of a word gives.

    At every point the longest piece of the vocabulary that matches is taken.
    A word with a byte that no piece can start with counts as one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(False)
                node = children[node][byte]
            ends[node] = node != 0
        fail, popped = [-1] * len(children), [0] * len(children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in children[parent].items():
                    below.append(node)
                    if ends[node]:
                        fail[node], popped[node] = 0, 1
                        continue
                    at, count = fail[parent], popped[parent]
                    while at >= 0 and byte not in children[at]:
                        at, count = fail[at], count + popped[at]
                    if at >= 0:
                        fail[node], popped[node] = children[at][byte], count
            level = below
        self._children, self._fail, self._popped = children, fail, popped

    def __call__(self, word: bytes) -> int:
        children, fail, popped = self._children, self._fail, self._popped
        node = count = 0
        for byte in word:
            while byte not in children[node]:
                count += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = children[node][byte]
        while node > 0:
            count += popped[node]
            node = fail[node]
        return count if node == 0 else 1


def count_pieces(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n_words, n_pieces) of each whole ``text``.

    Words are separated by single spaces, and a word's space is its first
    byte, as byte-level vocabularies write it.  An empty or NULL text has no
    words and no pieces.  Repeated rows are each counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        cache = WordCache(lambda words, first: [[counter((w if f else f" {w}").encode())] for w, f in zip(words, first)])
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                words = space_separated(texts)
                counts, starts, _ = cache(words)
                filled = np.diff(words.bounds) - ((words.end == words.begin)[words.bounds[:-1]] & (np.diff(words.bounds) == 1))
                columns = [batch.column(0).slice(first, len(texts)), pa.array(filled), pa.array(np.add.reduceat(counts[starts].astype(np.int64), words.bounds[:-1]))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Word and piece counts of the ``documents`` table.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_pieces(read_table(spark, root, "documents"), byte_level_vocabulary(path))
