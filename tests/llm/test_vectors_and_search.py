"""Whitening, vector groups and ranked search, against brute force on small tables."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from commispark.llm import ranked_search, vector_groups, whitening

VECTORS = "vec_id long, embedding array<float>, label int"
CLASHING = ("key", "x", "vector", "node", "leaf", "copies", "block", "pos", "col", "n", "terms", "counts", "query", "rank", "score", "body")


def clash(df):
    """Extra columns whose names the operators use themselves."""
    return df.withColumns({name: F.lit("x") for name in CLASHING if name not in df.columns})


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with near copies, exact copies and odd rows, made up for the test."""
    draw = np.random.default_rng(5)
    rows = []
    for cluster in range(60):
        base = draw.standard_normal(16)
        for _ in range(draw.integers(1, 12)):
            rows.append((base + draw.standard_normal(16) * draw.choice([0.05, 0.25, 0.33])).tolist())
    rows += [rows[3]] * 5 + [[0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0], None, [1e30] * 16, [1.0] * 16]
    table = [(i * 2, v, int(draw.integers(0, 3))) for i, v in enumerate(rows)]
    table[0] = (*table[0][:2], None)
    return table + [table[8]]


def true_groups(rows, cosine=0.93):
    data = {}
    for i, (_, v, label) in enumerate(rows):
        if label is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v):
            data[i] = np.float32(v).astype(float)
            data[i] /= np.linalg.norm(data[i])
    near = {i: [j for j in data if j != i and rows[j][2] == rows[i][2] and data[i] @ data[j] >= cosine] for i in data}
    found = []
    for i, (key, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            todo = [j for k in todo for j in near.get(k, []) if j not in seen and not seen.add(j)]
        lowest = min(rows[j][0] for j in seen)
        found.append((key, len(near.get(i, [])), lowest, lowest == key))
    return sorted(found)


@pytest.mark.parametrize("leaf, sample, block", [(1000, 40_000, 4000), (20, 40_000, 15), (20, 150, 4000)])
def test_vector_groups_match_brute_force(spark, vectors, monkeypatch, leaf, sample, block):
    for name, value in {"LEAF_ROWS": leaf, "SAMPLE_ROWS": sample, "BLOCK_ROWS": block, "TREES": 8}.items():
        monkeypatch.setattr(vector_groups, name, value)
    table = clash(spark.createDataFrame(vectors, VECTORS).repartition(3))
    found, true = sorted(map(tuple, vector_groups.group(table).collect())), true_groups(vectors)
    if leaf == 1000:
        assert found == true
    # With small leaves a pair may be parted in all trees, but none is invented or counted twice.
    assert all(f[1] <= t[1] for f, t in zip(found, true))
    assert sum(f[1] for f in found) >= 0.97 * sum(t[1] for t in true)


def test_trees_lead_near_vectors_to_common_leaves():
    draw = np.random.default_rng(3)
    base = draw.standard_normal((4000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    # A random step across, so that the cosine is exactly 0.93.
    step = draw.standard_normal(base.shape)
    step -= (step * base).sum(axis=1, keepdims=True) * base
    near = 0.93 * base + math.sqrt(1 - 0.93 ** 2) * step / np.linalg.norm(step, axis=1, keepdims=True)
    forest = vector_groups.build(base[:2000], [1] * 2000, 2000 / 500_000, 0.93)
    sets = [defaultdict(set), defaultdict(set)]
    for found, rows in zip(sets, (base, near)):
        for row, leaf in zip(*forest.leaves(rows, [1] * len(rows))):
            found[row].add(leaf)
    assert np.mean([bool(sets[0][i] & sets[1][i]) for i in range(4000)]) > 0.9
    assert max(Counter(leaf for leaves in sets[0].values() for leaf in leaves).values()) < 400


def test_whitening_matches_the_eigenvectors_of_the_covariance(spark, vectors):
    rows = [r for r in vectors if r[1] != [1e30] * 16]
    table = clash(spark.createDataFrame(rows, VECTORS).repartition(4))
    found = whitening.whiten(table).collect()
    kept = [(k, np.floor(256 * np.float32(v).astype(float))) for k, v, _ in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all()]
    x = np.unique([v for _, v in kept], axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert Counter(r.vec_id for r in found) == {k: 4 * n for k, n in Counter(k for k, _ in kept).items()}
    by_key = {k: v for k, v in kept}
    for r in found:
        value, direction, v = values[-r.component], directions[:, -r.component], by_key[r.vec_id]
        assert r.n == len(x) and abs(abs(r.whitened) - abs((v - x.mean(axis=0)) @ direction) / math.sqrt(value)) < 1e-8
        assert int(r.deviation) == sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0)))
        assert abs(r.explained / (value / values.sum()) - 1) < 1e-10 and r.identity_error < 1e-10


def test_whitening_of_vectors_that_hardly_vary(spark):
    table = lambda rows: spark.createDataFrame(rows, VECTORS)
    assert whitening.whiten(table([])).count() == 0
    assert whitening.whiten(table([(1, None, 1), (2, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)])).count() == 0
    line = whitening.whiten(table([(i, [float(i), 2.0 * i, 0.0], 1) for i in range(5)])).collect()
    assert {r.component for r in line} == {1} and all(abs(r.explained - 1) < 1e-12 for r in line)


@pytest.mark.parametrize("matrix", [np.diag([1.0, 1e-9, 1e-18]), np.vstack([np.eye(9)] * 2), np.vander(np.linspace(0, 1, 12))], ids=["graded", "equal", "hard"])
def test_singular_values_are_accurate(matrix):
    r = np.linalg.qr(matrix, mode="r")
    diagonal, upper, rotation = whitening.bidiagonal(r)
    found, true = np.sqrt(whitening.squared_singular_values(diagonal, upper)), np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(found, true, rtol=1e-10, atol=1e-15)
    values, directions = whitening.leading_directions(r, 4)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-10)
    assert np.allclose(r.T @ (r @ directions), directions * values, atol=1e-12 * values[0])


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def true_ranks(docs, items, limit):
    terms = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bags = [(key, Counter(terms(text))) for key, text in docs]
    lengths = [sum(bag.values()) for _, bag in bags]
    known, total, having = sum(map(bool, lengths)), sum(lengths), Counter(t for _, bag in bags for t in bag)
    weight = lambda t: math.floor(1000 * math.log((2 * known + 2) / (2 * having[t] + 1)))
    rows = []
    for item, text in items:
        scores = [(-sum(weight(t) * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * (25 + 75 * n * known // total))) for t in terms(text) if t in bag), key)
                  for (key, bag), n in zip(bags, lengths) if key is not None]
        rows += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(s for s in scores if s[0])[:limit])]
    return rows


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    words = [*"abcdefgh", "ñandú", "漢字", "C3PO", "x1"] + [f"w{i}" for i in range(60)]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    docs = [(i * 5 % 997, text(draw.randint(0, 40))) for i in range(900)]
    # Ties, repeated rows, odd rows and one very long text.
    docs += docs[:7] + [(5000 + i, docs[3][1]) for i in range(15)] + [(None, text(9)), (9001, None), (9002, ""), (9003, "?!"), (9004, text(60_000))]
    items = [(i, text(draw.randint(1, 30))) for i in range(12)] + [(12, None), (13, "unheard"), (14, docs[3][1]), (14, docs[3][1]), (None, "漢字 A a")]
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 100)
    monkeypatch.setattr(ranked_search, "PASS_QUERIES", 7)
    table = clash(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(true_ranks(docs, items, 10), key=str)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "word")], none.schema)
    assert all(ranked_search.search(*tables).count() == 0 for tables in ((none, none), (none, one), (one, none)))
    assert vector_groups.group(spark.createDataFrame([], VECTORS)).count() == 0
