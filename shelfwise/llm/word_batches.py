"""Per-word work on Arrow text batches, done once per distinct word.

Tokenizers that never join text across a space can be applied to each
distinct word alone; ids for whole texts are then gathered with numpy.  Words
are told apart by 64-bit hashes, and a bounded cache carries their ids from
batch to batch, so only new words are ever decoded or tokenized.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfwise.llm import hashing as H

CACHED_WORDS = 1 << 20


class Words(NamedTuple):
    """The space-separated words of some texts; a text without spaces, an empty or NULL one too, is one word."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # first word of each text, and the end

    def strings(self, at: np.ndarray) -> list[str]:
        return [self.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(self.begin[at].tolist(), self.end[at].tolist())]


def space_separated(texts: pa.Array) -> Words:
    """Split ``texts`` at each space; first words of texts hash apart from equal words further on."""
    data, starts = H.joined_bytes(texts)
    cut = data == 32
    cut[starts[1:] - 1] = True
    end = np.flatnonzero(cut)
    begin = np.concatenate([[0], end[:-1] + 1]).astype(np.int64) if len(end) else end
    bounds = np.searchsorted(begin, starts)
    hashes = H.word_hashes(data, begin, end)
    hashes[bounds[:-1]] ^= np.uint64(0x5851F42D4C957F2D)
    return Words(data, begin, end, hashes, bounds)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers starts[i] .. starts[i] + lengths[i] - 1 of all i, in order."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class WordCache:
    """Ids of words; ``encode(strings, first)`` finds those of new words, ``first`` marks texts' first words."""

    def __init__(self, encode: Callable[[list[str], list[bool]], list[list[int]]]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[int, int] = {}
        self._flat = [np.zeros(0, np.int32)]
        self._lengths = np.zeros(0, np.int64)

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of known words, first id of each word of ``words``, its number of ids)."""
        codes, distinct = pd.factorize(words.hashes)
        if len(self._slots) > CACHED_WORDS:
            self._forget()
        slots = self._slots
        keys = distinct.tolist()
        new = np.array([k for k, h in enumerate(keys) if h not in slots], np.int64)
        if len(new):
            sample = np.zeros(len(keys), np.int64)
            sample[codes[::-1]] = np.arange(len(codes))[::-1]
            is_first = np.zeros(len(codes), bool)
            is_first[words.bounds[:-1]] = True
            found = self._encode(words.strings(sample[new]), is_first[sample[new]].tolist())
            slots.update(zip(distinct[new].tolist(), range(len(slots), len(slots) + len(new))))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self._lengths = np.concatenate([self._lengths, lengths])
            self._flat = [np.concatenate([*self._flat, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))])]
        slot = np.fromiter(map(slots.__getitem__, keys), np.int64, len(keys))[codes]
        starts = np.cumsum(self._lengths) - self._lengths
        return self._flat[0], starts[slot], self._lengths[slot]
