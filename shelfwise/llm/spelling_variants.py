"""Spelling variants: words that differ from a much more frequent word by one letter.

Words are counted over all texts.  Two words one letter apart share their
first or their last half, so only words that share a half are compared.  They
are compared 64 at a time: for each position and letter, the bits of a 64-bit
number say which of 64 words have that letter there.  Reading a word letter by
letter, four such numbers keep track of the words that agree so far, and of
those that agree but for one letter replaced, added or left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.blocks import deal_in_blocks, group_bounds, whole_groups
from shelfwise.llm.staging import stage

SHORTEST = 5
FEWEST = 3
# A form is at least this many times as frequent as its variant.
LEAD = 2
BLOCK = 4096
# Distinct words that a task counts before it hands them on.
COUNTED = 1 << 19

_RUNS = re.compile(f"[a-zÀ-ÿ]{{{SHORTEST},}}")


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): words of ``docs`` (text) with at least ``SHORTEST`` letters and ``FEWEST`` occurrences.

    A word is a whole run of the letters a-z, A-Z (lower-cased) and U+00C0 to
    U+00FF (as they are).  A NULL text has no words.  A task holds one text
    and its words at a time, about eight times the text's size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                found.update(_RUNS.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(found) > COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    counts = docs.where(F.col("text").isNotNull()).select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def _near_pairs(words: np.ndarray, size: int, asks: np.ndarray, asked: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of asking words and of the words one letter away, of ``size`` and ``size + 1`` letters, within groups.

    Two words of ``size + 1`` letters are not compared.
    """
    letters = np.zeros((len(words), size + 2), np.int64)
    letters[:, : size + 1] = words.view(np.uint32).reshape(len(words), size + 1)
    length = size + (letters[:, size] > 0)
    group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # The asked words stand in 64-bit lanes one after another; a mask keeps each group to its own.
    held = np.flatnonzero(asked)
    slot = np.arange(len(held))
    lane, bit = slot // 64, np.uint64(1) << (slot % 64).astype(np.uint64)
    n_lanes = len(held) // 64 + 1
    begin, end = (np.searchsorted(held, edge) for edge in (bounds[:-1], bounds[1:]))

    def having(position: int) -> np.ndarray:
        """For each letter and lane, the words with that letter at ``position``."""
        bits = np.zeros(256 * n_lanes, np.uint64)
        np.bitwise_or.at(bits, letters[held, position] * n_lanes + lane, bit)
        bits[:n_lanes] = 0
        return bits

    of_length = np.zeros((2, n_lanes), np.uint64)
    np.bitwise_or.at(of_length, (length[held] - size, lane), bit)
    asking = np.flatnonzero(asks)
    visits = (np.where(end > begin, (end - 1) // 64 - begin // 64 + 1, 0))[group[asking]]
    row = np.repeat(asking, visits)
    at = np.arange(len(row)) - np.repeat(np.cumsum(visits) - visits, visits) + begin[group[row]] // 64
    full = ~np.uint64(0)
    low = np.maximum(begin[group[row]] - 64 * at, 0).astype(np.uint64)
    high = np.maximum(64 * (at + 1) - end[group[row]], 0).astype(np.uint64)
    same = (full << low) & (full >> high)
    replaced, longer, shorter = (np.zeros(len(row), np.uint64) for _ in range(3))
    before, here, after = np.zeros(256 * n_lanes, np.uint64), having(0), having(1)
    short = length[row] == size
    near = np.zeros(len(row), np.uint64)
    for position in range(size + 1):
        if position == size:
            near = np.where(short, (replaced & of_length[0, at]) | ((longer | same) & of_length[1, at]), np.uint64(0))
        key = letters[row, position] * n_lanes + at
        match = here[key]
        replaced = (replaced & match) | (same & ~match)
        longer = (longer | same) & after[key]
        shorter = (shorter & before[key]) | same
        same = same & match
        before, here, after = here, after, having(min(position + 2, size + 1))
    near |= np.where(short, np.uint64(0), shorter & of_length[0, at])
    hits = np.flatnonzero(near)
    which, place = np.nonzero(np.unpackbits(near[hits].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[hits[which]], held[at[hits[which]] * 64 + place]


def _best_near(batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each asking word of the batch with near words: their number, and the most frequent one."""
    sizes = batch.column("size").to_numpy()
    asks, asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "asked"))
    n = batch.column("n").to_numpy()
    bounds = group_bounds(batch, 5)
    found = []
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(sizes)) + 1, [len(batch)]])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        size = int(sizes[a])
        words = np.array(batch.column("word").slice(a, b - a).to_pylist(), f"<U{size + 1}")
        inside = bounds[(bounds >= a) & (bounds <= b)] - a
        left, right = _near_pairs(words, size, asks[a:b], asked[a:b], inside)
        # Words that share both halves meet twice; only the meeting by the first half counts.
        letters = words.view(np.uint32).reshape(b - a, -1)[:, : size // 2]
        by_end = batch.column("by_end").slice(a, b - a).to_numpy(zero_copy_only=False)
        new = ~by_end[left] | (letters[left] != letters[right]).any(axis=1)
        left, right = left[new], right[new]
        place = np.empty(b - a, np.int64)
        place[np.argsort(words, kind="stable")] = np.arange(b - a)
        order = np.lexsort((place[right], -n[a:b][right], left))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.diff(left, prepend=-1))
        found.append((a + left[first], a + right[first], np.diff(np.append(first, len(left)))))
    word, near, count = (np.concatenate(x) for x in zip(*found))
    text = batch.column("word")
    return pa.RecordBatch.from_arrays([text.take(pa.array(word)), pa.array(count, pa.int64()), text.take(pa.array(near)), pa.array(n[near])], names=["word", "n_near", "near", "near_n"])


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for the words of ``counts`` (word, n) with at least one word a letter away.

    ``form`` is the most frequent near word, of equally frequent ones the
    smallest.  Words of n and of n or n + 1 letters meet if their first
    n // 2 or their other letters from the end agree.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, 5):
            yield _best_near(batch)

    length = F.char_length("word")
    sized = counts.withColumn("size", F.explode(F.array(length, length - 1)))
    halves = sized.withColumn("by_end", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.when(F.col("by_end"), F.expr("right(word, size - size div 2)")).otherwise(F.expr("left(word, size div 2)"))
    rows = halves.select("size", "by_end", half.alias("half"), "word", "n", F.lit(True).alias("home"))
    dealt = deal_in_blocks(rows, ["size", "by_end", "half"], "word", BLOCK)
    found = dealt.mapInArrow(compare, "word string, n_near long, near string, near_n long")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.near").alias("form"), F.col("best.near_n").alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where each word arrives by going from form to form.

    Every turn doubles the steps taken.  A form is more frequent than its
    variant, so there are no circles.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        roots = moved.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that ``count_words`` finds in ``docs``.

    ``n_near`` counts the words that differ by one letter replaced, added or
    left out.  ``form`` is the most frequent of them if it is at least ``LEAD``
    times as frequent as the word, else NULL, and ``root`` is where the forms
    lead in the end, the word itself if it has none.
    """
    words = stage(count_words(docs), "words")
    near = words.join(near_words(words), "word", "left")
    lead = F.col("form_n") >= LEAD * F.col("n")
    judged = stage(near.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(lead, F.col("form")).alias("form"), F.when(lead, F.col("form_n")).alias("form_n")), "forms")
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

