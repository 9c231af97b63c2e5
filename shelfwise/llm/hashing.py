"""Vectorised word, shingle and SuperMinHash hashing of Arrow text batches.

Used inside Arrow batches of ``mapInArrow`` jobs.  A word is a run of bytes
other than space and the control characters 9 to 13; nothing here decodes
text or loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at a time; a longer text is hashed alone and whole.
SLICE_BYTES = 1 << 19
LONG_WORD = 256

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, *range(9, 14)]] = False
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_GAMMA = np.uint64(_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.full(n, base, np.uint64) for base in (_BASE, _BASE_INVERSE))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) in runs of about ``limit`` bytes; every row is in exactly one run."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a line break after each, and where each text starts (NULL: empty)."""
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ended = pc.binary_join_element_wise(column, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
    starts = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2], np.uint8) if len(ended) else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def run_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``values``: equal runs have equal hashes wherever they stand."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def range_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range of ``data``; ``fold_case`` treats A-Z as a-z."""
    return run_hashes((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data], begin, end)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """``range_hashes`` of words.  Its sums wrap, and long runs of few different letters can share one, so long words get a digest."""
    hashes = range_hashes(data, begin, end, fold_case)
    for k in np.flatnonzero(end - begin > LONG_WORD).tolist():
        word = data[begin[k] : end[k]].tobytes()
        hashes[k] = int.from_bytes(blake2b(word.lower() if fold_case else word, digest_size=8).digest(), "little")
    return hashes


def words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start byte and end byte of each word, and each text's first word number (one more entry than texts).

    Byte positions are those of ``joined_bytes``.
    """
    data, starts = joined_bytes(texts)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    begin, end = edges[0::2], edges[1::2]
    return word_hashes(data, begin, end, fold_case), begin, end, np.searchsorted(begin, starts)


def shingles(hashes: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and each set's first entry; a shorter text is one run, an empty one none."""
    n_words = np.diff(first_word)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first_word[:-1], counts)
    left = np.repeat(first_word[1:], counts) - at
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        has = left > k
        word = hashes[np.minimum(at + k, len(hashes) - 1)] if len(hashes) else out
        out = mix(out * _GAMMA + np.where(has, word, np.uint64(0)) + np.uint64(k + 1))
    return out, bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each set, and the new set bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    count = np.zeros(len(values) + 1, np.int64)
    np.cumsum(keep, out=count[1:])
    return values[keep], count[bounds]


def set_fingerprints(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums over each set's distinct values: equal sets give equal pairs."""
    pair = []
    for salt in (1, 2):
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix(values + np.uint64(salt * 0x51ED27)), out=sums[1:])
        pair.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
    return pair[0], pair[1]


def superminhash(values: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` numbers per set.

    In step j each element draws a fraction and the next place of its own
    random permutation of the signature's places, and offers j + fraction
    there.  Offers of later steps are always larger, so a set is finished as
    soon as all its places hold values below the next step; large sets end
    after a few steps.  An empty set keeps the largest value everywhere.
    """
    n = len(bounds) - 1
    best = np.full(n * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    places = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint32), len(values)).reshape(-1, size)
    row = np.arange(len(values))
    state = values
    for step in range(size):
        state = mix(state + _GAMMA)
        pick = step + ((state & np.uint64(0xFFFFFF)) % np.uint64(size - step)).astype(np.int64)
        place = places[row, pick]
        places[row, pick] = places[row, step]
        np.minimum.at(best, owner * size + place, (np.uint64(step) << np.uint64(40)) | (state >> np.uint64(24)))
        open_sets = best.reshape(n, size).max(axis=1) >= np.uint64(step + 1) << np.uint64(40)
        going = open_sets[owner]
        if not going.any():
            break
        owner, row, state = owner[going], row[going], state[going]
    return best.reshape(n, size)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature places; the band's number is part of the key."""
    n, size = signatures.shape
    keys = np.zeros((n, size // rows), np.uint64) + np.arange(size // rows, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * _GAMMA + signatures[:, k : size // rows * rows : rows])
    return keys.view(np.int64)
