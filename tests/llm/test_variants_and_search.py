"""Spelling variants, word search and vector links against brute force; all texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import lexical_search, spelling_variants, vector_links
from shelfwise.llm.blocks import deal_in_blocks

SCHEMA = "doc_id long, text string, word string, n int, label string"


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _variants(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            forms[w] = best
    roots = {}
    for w in counts:
        roots[w] = w
        while roots[w] in forms:
            roots[w] = forms[roots[w]]
    return {(w, forms.get(w), roots[w], n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(300)]
    lines = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(300)], k=400)) for _ in range(12)]
    return [None, "", " 12 ", "Straße ÀÈÌÒÙ àèìòù", lines[0], *lines, lines[1].upper(), "a" * 70_000, ("b" * 3000 + " ") * 4, ("b" * 2999 + "-") * 9]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", i, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("block", [4096, 7])
def test_spelling_variants_match_all_pairs(monkeypatch, docs, texts, block):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(r for t in texts for r in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    found = [tuple(r) for r in spelling_variants.spelling_variants(docs).collect()]
    assert len(found) == len(counts) and set(found) == _variants(counts)
    assert any(root != form and form for _, form, root, *_ in found)


def test_each_row_meets_each_home_row_once(spark):
    rows = spark.range(50).selectExpr("id", "id % 2 AS k", "id % 3 = 0 AS home")
    blocks = {}
    for r in deal_in_blocks(rows.where("id <> 48").union(spark.sql("SELECT 99L, 7L, true")), ["k"], "id", 6).collect():
        for part in ("asks", "asked"):
            if r[part]:
                blocks.setdefault((r.k, r.across, r.down), {"asks": [], "asked": []})[part].append(r.id)
    met = Counter((a, b) for block in blocks.values() for a in block["asks"] for b in block["asked"])
    assert met == {(a, b): 1 for a in range(50) for b in range(0, 48, 3) if a != 48 and a % 2 == b % 2}


def test_word_search_matches_scoring_every_document(monkeypatch, spark, docs, texts):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 4)
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 2)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 200)
    items = [(1, texts[5][:300]), (2, "12 straße, 12"), (3, None), (4, "?!"), (5, "b" * 2999), (None, texts[7][40:90]), (1, texts[5][:300])]
    terms = lambda t: Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower()))
    held = {i: c for i, t in enumerate(texts) if (c := terms(t))}
    total, n = sum(map(Counter.total, held.values())), len(held)
    holding = Counter(t for c in held.values() for t in c)
    want = set()
    for ident, text in dict(items).items():
        scores = []
        for i, c in held.items():
            norm = 75 + 25 * c.total() * n // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t, k in terms(text).items() if t in c)
            scores += [(-score, i)] if score else []
        want |= {(ident, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)}
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in lexical_search.rank_documents(docs, asked, k=5).collect()]
    assert len(found) == len(want) and set(found) == want
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


def test_vector_links_match_all_pairs(monkeypatch, spark):
    monkeypatch.setattr(vector_links, "BLOCK", 16)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 12)).astype(np.float32)
    x[100:160] = x[3] + rng.normal(size=(60, 12)) * 0.15
    x[200:240] = x[4]
    x[240:250] = x[4] * 7
    label = [i % 2 if i > 250 else 1 for i in range(900)]
    odd = [(1000, None, 1), (1001, [0.0] * 12, 1), (1002, [float("inf")] * 12, 1), (1003, [None] * 12, 1), (1004, x[4].tolist(), None), (1005, [1.0], 1), (1006, [2.0], 1), (None, x[4].tolist(), 1)]
    rows = [(i, v.tolist(), n) for i, (v, n) in enumerate(zip(x, label))]
    found = {r.vec_id: tuple(r)[1:] for r in vector_links.link_vectors(spark.createDataFrame([*rows, rows[4], *odd], "vec_id long, embedding array<float>, label int")).collect()}
    unit = x / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & np.equal.outer(label, label) & ~np.eye(900, dtype=bool)
    low = np.arange(900)
    for _ in range(20):
        low = np.minimum(low, np.where(near, low, 900).min(axis=1))
    assert {i for i, r in found.items() if i is not None and i > 1000 and r != (0, i, True)} == {1005, 1006}
    assert found[1006] == (1, 1005, False) and found[None] == (0, None, True) and len(found) == 908
    links = sum(found[i][0] for i in range(900))
    assert 0.97 * near.sum() <= links <= near.sum()
    assert np.mean([found[i][1] == low[i] for i in range(900)]) > 0.99


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_links.link_vectors(empty).count() == 0
