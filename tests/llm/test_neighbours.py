"""Graph search against brute force, with unusable and repeated vectors made up for the test."""

from __future__ import annotations

import numpy as np

from shelfwise.llm.components import connected_components
from shelfwise.llm.neighbour_graph import _first_pairs, _improve, build_graph, nearest_rows, search_graph

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 16)).astype(np.float32)
    x[300:330] = x[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(1000, None, 0), (1100, [0.0] * 16, 0), (1200, [float("nan")] * 16, 0), (1300, [None] * 16, 0), rows[5]]
    found = {}
    for r in nearest_rows(spark.createDataFrame(rows, SCHEMA), every=100).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == [0, 100, 200, 300, 400, 500]
    hits = 0
    for q, answers in found.items():
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        hits += len({int(i) for i in np.lexsort((np.arange(600), far))[:10]} & {i for i, _ in answers})
        assert np.allclose([s for _, s in answers], [far[i] for i, _ in answers], atol=1e-12)
    assert hits >= 54 and [i for i, _ in found[100]] == list(range(300, 310))


def test_one_very_long_vector_leaves_the_graph_of_the_others_right(spark):
    x = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    x[0] *= 1e30
    links = {(r.node, r.neighbour) for r in build_graph(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, embedding array<float>")).collect()}
    far = ((x[1:, None].astype(float) - x[None, 1:]) ** 2).sum(axis=2)
    near = np.argsort(far, axis=1)[:, 1:11] + 1
    assert np.mean([(i + 1, int(j)) in links for i, row in enumerate(near) for j in row]) > 0.9


def test_a_walk_goes_on_until_it_has_opened_all_in_view(spark):
    nodes = spark.createDataFrame([(i, [float(i)]) for i in range(12)], "node long, embedding array<float>")
    graph = spark.createDataFrame([(i, i + 1) for i in range(11)], "node long, neighbour long")
    starts = spark.createDataFrame([(0, [11.0], 0)], "query long, target array<float>, node long")
    assert {r.node: r.distance for r in search_graph(nodes, graph, starts).collect()} == {i: 11.0 - i for i in range(12)}


def test_a_turn_compares_only_pairs_with_a_new_neighbour(spark):
    nodes = spark.createDataFrame([(i, [float(i)]) for i in range(4)], "node long, embedding array<float>")
    links = lambda *new: spark.createDataFrame([(0, 1, 1.0, 1 in new), (0, 2, 4.0, 2 in new), (0, 3, 9.0, 3 in new)], "node long, neighbour long, square double, new boolean")
    found = lambda *new: {(r.node, r.neighbour) for r in _improve(nodes, links(*new)).collect() if 0 not in r[:2]}
    assert found() == set() and found(3) == {(1, 3), (3, 1), (2, 3), (3, 2)}


def test_first_neighbours_do_not_depend_on_the_number_of_shuffle_parts(spark):
    x = np.random.default_rng(5).normal(size=(600, 8)).astype(np.float32)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, embedding array<float>").repartition(40)
    found = {r[:2] for r in _first_pairs(nodes, 1, 0).collect()}
    assert len(found) == 600 * 20 and found == {r[:2] for r in _first_pairs(nodes.coalesce(1), 1, 0).collect()}
    assert {r.node for r in _first_pairs(nodes, 3, 0).collect()} == set(range(600))


def test_few_or_no_vectors(spark):
    rows = [(100 * i, [float(i), 1.0], 0) for i in range(4)]
    assert nearest_rows(spark.createDataFrame(rows, SCHEMA), every=100).count() == 12
    assert nearest_rows(spark.createDataFrame([], SCHEMA), every=100).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}
