"""Nearest neighbours by NN-descent and greedy graph search.

Equal vectors form one node.  A first neighbour list comes from comparing
nodes that random directions leave together: slabs along one direction, split
further within each task.  NN-descent then improves it: the neighbours of one
node are likely neighbours of each other.  Each turn compares only pairs with
a neighbour that is new since the turn before, and only around nodes that have
one, until hardly any link changes.  Queries walk the finished graph, always
opening the nearest nodes not yet opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import read_table, stage

NEIGHBOURS = 20
DIRECTIONS = 4
# Nodes of a slab, which one task splits and compares.
SLAB = 8192
# Times that each slab of nodes is split anew, and the most nodes left together.
SPLITS = 6
CHUNK = 256
# The graph is settled when a turn replaces a smaller share of its links.
SETTLED = 0.001
# Nearest nodes that a query keeps in view.
VIEW = 160


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, embedding) without NULL or zero vectors and those with NULL or non-finite components; one row per id."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding")).dropDuplicates(["vec_id"])


def _matrix(vectors: pa.Array, rows: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64) if rows else np.zeros((0, 1))


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * x @ y.T, 0)


def _split(x: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
    """The row numbers of ``x``, halved along random directions until at most ``CHUNK`` are together."""
    waiting, parts = [np.arange(len(x))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= CHUNK:
            parts.append(rows)
            continue
        one, other = x[random.choice(rows, 2, replace=False)]
        order, half = np.argpartition(x[rows] @ (one - other), len(rows) // 2), len(rows) // 2
        waiting += [rows[order[:half]], rows[order[half:]]]
    return parts


def _nearest_together(x: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, squared distances) of the nearest others that each row of ``x`` meets in ``SPLITS`` splits."""
    k = min(NEIGHBOURS, len(x) - 1)
    near, far = np.zeros((len(x), SPLITS * k), np.int64), np.zeros((len(x), SPLITS * k))
    for turn in range(0, SPLITS * k, k):
        for rows in _split(x, random):
            squares = _squares(x[rows], x[rows])
            np.fill_diagonal(squares, np.inf)
            best = np.argpartition(squares, k - 1, axis=1)[:, :k]
            near[rows, turn : turn + k], far[rows, turn : turn + k] = rows[best], np.take_along_axis(squares, best, 1)
    order = np.argsort(near, axis=1)
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    far[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf  # met more than once
    best = np.argpartition(far, k - 1, axis=1)[:, :k]
    return np.take_along_axis(near, best, 1), np.take_along_axis(far, best, 1)


def _pairs(node: np.ndarray, neighbour: np.ndarray, square: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(neighbour), pa.array(square)], names=["node", "neighbour", "square"])


PAIRS = "node long, neighbour long, square double"


def _first_pairs(nodes: DataFrame, slabs: int, direction: int) -> DataFrame:
    """Near pairs within ``slabs`` equal slabs of nodes along one random direction."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, vectors = batch.column(0).slice(i, 1).flatten().flatten()
                if len(ids) > 1:
                    near, far = _nearest_together(_matrix(vectors, len(ids)), np.random.default_rng(direction))
                    yield _pairs(np.repeat(ids.to_numpy(), near.shape[1]), ids.to_numpy()[near].ravel(), far.ravel())

    sign = lambda x, i: F.when(F.xxhash64(i, F.lit(direction)) % 2 == 0, x.cast("double")).otherwise(-x.cast("double"))
    along = F.aggregate(F.transform("embedding", sign), F.lit(0.0), lambda s, x: s + x)
    placed = nodes.withColumn("along", along).withColumn("slab", F.lit(0.0))
    if slabs > 1:
        cut = QuantileDiscretizer(numBuckets=slabs, inputCol="along", outputCol="slab", relativeError=0.1 / slabs)
        placed = cut.fit(placed.drop("slab")).transform(placed.drop("slab"))
    return placed.groupBy("slab").agg(F.array_sort(F.collect_list(F.struct("node", "embedding"))).alias("members")).select("members").mapInArrow(compare, PAIRS)


def _improve(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Pairs among the neighbours of each node that are nearer than what one of the two has in ``graph``.

    Pairs of neighbours that were both there a turn before have been compared then.
    """

    def join_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            bounds = batch.column(0).offsets.to_numpy()
            ids, new, reach, vectors = batch.column(0).flatten().flatten()
            ids, new, reach = (c.to_numpy(zero_copy_only=False) for c in (ids, new, reach))
            for a, b in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0]):
                x = _matrix(vectors.slice(a, b - a), b - a)
                squares = _squares(x, x)
                nearer = (squares < reach[a:b, None]) & (new[a:b, None] | new[a:b])
                np.fill_diagonal(nearer, False)
                if b - a > NEIGHBOURS + 1:  # no node can keep more than its nearest of these
                    nearer &= squares <= np.partition(squares, NEIGHBOURS, axis=1)[:, NEIGHBOURS, None]
                one, other = np.nonzero(nearer)
                gap = x[one] - x[other]
                found.append((ids[a + one], ids[a + other], np.einsum("ij,ij->i", gap, gap)))
            yield _pairs(*(np.concatenate(c) for c in zip(*found)))

    back = Window.partitionBy("neighbour").orderBy("square", "node")
    reverse = graph.withColumn("turn", F.row_number().over(back)).where(F.col("turn") <= NEIGHBOURS)
    around = graph.select(F.col("node").alias("centre"), F.col("neighbour").alias("node"), "new").unionByName(reverse.select(F.col("neighbour").alias("centre"), "node", "new"))
    around = around.repartition("centre").groupBy("centre", "node").agg(F.min("new").alias("new"))
    lists = around.groupBy("centre").agg(F.collect_list(F.struct("node", "new")).alias("around")).where(F.exists("around", lambda n: n["new"]))
    full = F.when(F.count("*") >= NEIGHBOURS, F.max("square")).otherwise(float("inf"))
    known = nodes.join(graph.groupBy("node").agg(full.alias("reach")), "node", "left").fillna(float("inf"), "reach")
    met = lists.select("centre", F.inline("around")).join(known, "node")
    return met.groupBy("centre").agg(F.collect_list(F.struct("node", "new", "reach", "embedding")).alias("around")).select("around").mapInArrow(join_local, PAIRS)


def _keep_nearest(pairs: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` nearest of each node's ``pairs``; a pair is ``new`` if no row says otherwise."""
    order = Window.partitionBy("node").orderBy("square", "neighbour")
    best = pairs.repartition("node").groupBy("node", "neighbour").agg(F.min("square").alias("square"), F.min("new").alias("new"))
    return best.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= NEIGHBOURS).drop("turn")


def build_graph(nodes: DataFrame) -> DataFrame:
    """(node, neighbour, square): about the ``NEIGHBOURS`` nearest others of each of ``nodes`` (node, embedding).

    Distances are taken between the vectors as they are, in double precision,
    so a vector of any length leaves the links among the others unchanged.
    """
    slabs = -(-nodes.count() // SLAB)
    first = _first_pairs(nodes, slabs, 0)
    for direction in range(1, DIRECTIONS):
        first = first.unionByName(_first_pairs(nodes, slabs, direction))
    graph = stage(_keep_nearest(first.withColumn("new", F.lit(True))), "neighbours")
    while True:
        known, found = graph.withColumn("new", F.lit(False)), _improve(nodes, graph).withColumn("new", F.lit(True))
        graph = stage(_keep_nearest(known.unionByName(found)), "neighbours")
        links, new = graph.agg(F.count("*"), F.count_if("new")).first()
        if new <= SETTLED * links:
            return graph.drop("new")


def search_graph(nodes: DataFrame, graph: DataFrame, starts: DataFrame) -> DataFrame:
    """(query, node, distance): the nodes in view of each query when its walk ends.

    ``starts`` (query, target, node) gives each query's vector and a node to
    begin at.  A walk ends when all nodes in view are opened.  Distances are
    Euclidean, in double precision.
    """
    links = graph.select("node", "neighbour").unionByName(graph.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"))).distinct()
    links = stage(links, "links")
    targets = stage(starts.select("query", "target").dropDuplicates(["query"]), "targets")
    gap = F.zip_with("embedding", "target", lambda a, b: a.cast("double") - b.cast("double"))
    distance = F.sqrt(F.aggregate(gap, F.lit(0.0), lambda s, x: s + x * x))
    nearest = Window.partitionBy("query").orderBy("distance", "node")

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.join(nodes, "node").join(targets, "query").select("query", "node", distance.alias("distance"))

    view = stage(measured(starts.select("query", "node")).withColumn("opened", F.lit(False)), "view")
    while not view.where("NOT opened").isEmpty():
        reached = view.where("NOT opened").join(links, "node").select("query", F.col("neighbour").alias("node")).distinct()
        new = measured(reached.join(view, ["query", "node"], "left_anti")).withColumn("opened", F.lit(False))
        seen = view.withColumn("opened", F.lit(True)).unionByName(new)
        view = stage(seen.withColumn("turn", F.row_number().over(nearest)).where(F.col("turn") <= VIEW).drop("turn"), "view")
    return view.drop("opened")


def nearest_rows(rows: DataFrame, every: int, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of ``rows`` (vec_id, embedding) whose id is a multiple of ``every``.

    ``score`` is the Euclidean distance; the ``k`` nearest others come first
    to last, ties by smaller ``vec_id``, and all others if there are fewer.
    Unusable vectors (see ``usable_vectors``) are neither asked nor found.
    """
    vectors = stage(usable_vectors(rows), "vectors")
    lowest = vectors.groupBy("embedding").agg(F.min("vec_id").alias("node"))
    nodes = stage(lowest.select("node", "embedding"), "nodes")
    members = stage(vectors.join(nodes, "embedding").select("node", "vec_id"), "members")
    # k + 1 members of a node are enough for any query, one of which may be the query itself.
    few = members.withColumn("turn", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(F.col("turn") <= k + 1).drop("turn")
    asked = members.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    own = asked.select("node").distinct().join(nodes, "node").select(F.col("node").alias("query"), F.col("embedding").alias("target"), "node")
    found = search_graph(nodes, build_graph(nodes), own)
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    answers = found.join(few, "node").select("query", "vec_id", "distance")
    # Queries with equal vectors share their answers, cut to what any of them can need.
    shared = answers.withColumn("turn", F.row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id"))).where(F.col("turn") <= k + 1)
    matched = asked.withColumnRenamed("node", "query").join(shared, "query").where("vec_id <> query_id")
    ranked = matched.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", F.col("distance").alias("score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest rows of every hundredth vector of the ``embeddings`` table."""
    return nearest_rows(read_table(spark, root, "embeddings"), every=100)
