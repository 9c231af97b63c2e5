"""Near-duplicate vectors of one label, found through an inverted multi-index.

Each half of the vectors has a codebook of its own; the pairs of a first and a
second half's code form a fine grid of cells.  Every vector visits the cells
nearest to it, in the order of their summed distances, until a near-duplicate
would have been met with the probability asked for.  What it meets is compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.blocks import deal_in_blocks, group_bounds, whole_groups
from shelfwise.llm.components import connected_components
from shelfwise.llm.staging import read_table, stage

# Vectors that the codebooks are learned from, at most.
SAMPLE = 20_000
# Codes of a half, at most; their number grows with the root of the number of vectors.
CODES = 1024
# Share of pairs, at the very limit of similarity, whose cells are visited.
RECALL = 0.98
BLOCK = 1024


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One row of unit length per vector, cut or filled with zeros to ``width`` if given."""
    flat, offsets = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), vectors.offsets.to_numpy()
    sizes = np.diff(offsets)
    full = np.zeros((len(vectors), int(sizes.max(initial=0))))
    full[np.arange(full.shape[1]) < sizes[:, None]] = flat
    full /= np.abs(full).max(axis=1, initial=0)[:, None]
    full /= np.linalg.norm(full, axis=1)[:, None]
    if width is None:
        return full
    return np.pad(full[:, :width], ((0, 0), (0, max(0, width - full.shape[1]))))


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * x @ centres.T, 0)


def _codebook(x: np.ndarray, codes: int, rng: np.random.Generator, turns: int = 12) -> np.ndarray:
    """Centres of ``x`` by k-means; a centre left without rows stays where it is."""
    centres = x[rng.choice(len(x), codes, replace=False)]
    for _ in range(turns):
        own = _squares(x, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        count = np.bincount(own, minlength=codes)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


class MultiIndex:
    """The two codebooks, and how much farther than the nearest cell a vector has to look."""

    def __init__(self, sample: np.ndarray, vectors: int, similarity: float) -> None:
        rng = np.random.default_rng(11)
        self.width = sample.shape[1]
        self.codes = min(max(int(vectors**0.5 / 8), 1), CODES, len(sample))
        half = self.width // 2
        self.books = _codebook(sample[:, :half], self.codes, rng), _codebook(sample[:, half:], self.codes, rng)
        # Partners in random directions, just similar enough, show how far to look.
        asked = sample[rng.permutation(len(sample))[:2000]]
        aside = rng.normal(size=asked.shape)
        aside -= (aside * asked).sum(1)[:, None] * asked
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-300)[:, None]
        partner = similarity * asked + (1 - similarity**2) ** 0.5 * aside
        row = np.arange(len(asked))
        extra = sum(near[row, far.argmin(axis=1)] for near, far in zip(self.extra(asked), self.extra(partner)))
        self.reach = float(np.quantile(extra, RECALL))

    def extra(self, x: np.ndarray) -> list[np.ndarray]:
        """For each half, the squared distance of every code beyond that of the nearest."""
        far = [_squares(part, book) for part, book in zip(np.split(x, [self.width // 2], axis=1), self.books)]
        return [d - d.min(axis=1, keepdims=True) for d in far]

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, cell, home) of the cells to visit: each row's own, and those within reach with a higher number.

        Of two cells, only vectors of the lower one visit the other, so two
        vectors meet at most once.
        """
        first, second = self.extra(x)
        home = first.argmin(axis=1) * self.codes + second.argmin(axis=1)
        order = first.argsort(axis=1), second.argsort(axis=1)
        first, second = (np.take_along_axis(e, o, 1) for e, o in zip((first, second), order))
        rows, cells = [np.arange(len(x))], [home]
        going = np.arange(len(x))
        # Step by step to the next nearest code of the first half; the second half's codes
        # that are still within reach become fewer each time.
        for step in range(self.codes):
            going = going[first[going, step] <= self.reach]
            if not len(going):
                break
            row, code = np.nonzero(second[going] <= self.reach - first[going, step][:, None])
            row = going[row]
            cell = order[0][row, step] * self.codes + order[1][row, code]
            ahead = cell > home[row]
            rows.append(row[ahead])
            cells.append(cell[ahead])
        row, cell = np.concatenate(rows), np.concatenate(cells)
        return row, cell, np.arange(len(row)) < len(x)


def _group_links(ids: np.ndarray, copies: np.ndarray, x: np.ndarray, asks: np.ndarray, asked: np.ndarray, home: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, linked copies, lowest id linked to it through this block) of the linked rows of a block."""
    left, right = np.flatnonzero(asks), np.flatnonzero(asked)
    near = (x[left] @ x[right].T >= similarity) & (ids[left][:, None] != ids[right])
    left_has, right_has = near.any(axis=1), near.any(axis=0)
    left, right, near = left[left_has], right[right_has], near[np.ix_(left_has, right_has)]
    if not len(left):
        return ids[:0], copies[:0], ids[:0]
    # Rows at home ask each other both ways; a visit counts for both sides at once.
    at_home = home[left]
    links = near @ copies[right]
    answers = copies[left] @ (near & ~at_home[:, None])
    low_left, low_right = ids[left], ids[right]
    while True:
        far = np.iinfo(np.int64).max
        new_left = np.minimum(low_left, np.where(near, low_right, far).min(axis=1))
        new_right = np.minimum(low_right, np.where(near, new_left[:, None], far).min(axis=0))
        if (new_left == low_left).all() and (new_right == low_right).all():
            return np.concatenate([ids[left], ids[right]]), np.concatenate([links, answers]), np.concatenate([low_left, low_right])
        low_left, low_right = new_left, new_right


def _usable(rows: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the rows that can be linked, one per id."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))
    one = fit.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("row"))
    return one.select("vec_id", "row.label", "row.embedding")


def _node_links(nodes: DataFrame, index: MultiIndex, similarity: float) -> DataFrame:
    """(node, links, low) found in each block of ``nodes`` (node, copies, label, embedding)."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                row, cell, home = index.visits(_matrix(batch.column("embedding"), index.width))
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(home)], names=[*taken.schema.names, "cell", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, 5):
            found = [(np.zeros(0, np.int64),) * 3]
            bounds = group_bounds(batch, 5).tolist()
            ids, copies, asks, asked, home = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "copies", "asks", "asked", "home"))
            for a, b in zip(bounds[:-1], bounds[1:]):
                x = _matrix(batch.column("embedding").slice(a, b - a))
                found.append(_group_links(ids[a:b], copies[a:b], x, asks[a:b], asked[a:b], home[a:b], similarity))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "links", "low"])

    kinds = {f.name: f.dataType.simpleString() for f in nodes.schema}
    visits = nodes.mapInArrow(visit, ", ".join(f"{c} {t}" for c, t in kinds.items()) + ", cell long, home boolean")
    # Vectors of different lengths have no cosine, so they never meet.
    cells = visits.withColumn("size", F.size("embedding"))
    return deal_in_blocks(cells, ["label", "size", "cell"], "node", BLOCK).mapInArrow(compare, "node long, links long, low long")


def link_vectors(rows: DataFrame, similarity: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each id of ``rows`` (vec_id, embedding, label).

    Vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``similarity``.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable by
    links, and the row with that id is ``kept``.  Without a label, or with a
    vector that is NULL, zero or holds NULL or non-finite numbers, a row is
    linked with nothing; so are vectors of different lengths.  Of rows that
    share an id, the one with the smallest label and vector counts; rows
    without an id give one row that is kept.
    """
    vectors = stage(_usable(rows), "vectors")
    # Equal vectors are compared once, under their smallest id.
    equal = vectors.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stage(equal.select("node", "copies", "label", "embedding"), "nodes")
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("embedding").toArrow().column(0).combine_chunks()
    count = nodes.count()
    if not count:
        return rows.select(F.col("vec_id").cast("long").alias("vec_id")).distinct().select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stage(_node_links(nodes, MultiIndex(_matrix(sample), count, similarity), similarity), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()).withColumnRenamed("component", "group")
    judged = nodes.join(links, "node", "left").join(groups, "node", "left")
    known = judged.select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("group", "node").alias("component_id"))
    members = vectors.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    whole = rows.select(F.col("vec_id").cast("long").alias("vec_id")).distinct().join(members, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return whole.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates among all vectors of the ``embeddings`` table."""
    return link_vectors(read_table(spark, root, "embeddings"))
