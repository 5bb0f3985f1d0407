import numpy as np
from pyspark.sql import functions as F

from dwellkit.llm import vector_tree
from dwellkit.llm.vector_tree import best, nearest
from tests.llm.texts import frame

SCHEMA = "vec_id bigint, embedding array<float>"


def brute(rows, k):
    x = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i, v in zip([r[0] for r in rows], x):
        if i % 20 == 0:
            near = sorted((-s, j) for (j, _), s in zip(rows, x @ v) if j != i)[:k]
            out[i] = [j for _, j in near]
    return out


def results(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))) * rng.uniform(0.5, 2, (3000, 1))
    x[100:400] = x[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got, want = results(nearest(frame(spark, rows, SCHEMA), F.col("vec_id") % 20 == 0)), brute(rows, 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[i]) & set(want[i])) / 20 for i in want]) >= 0.9


def test_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [1.0]), (20, [-1.0, 0.0])]
    got = results(nearest(frame(spark, rows, SCHEMA), F.col("vec_id") % 20 == 0))
    assert got == {0: [1, 2, 20], 20: [1, 2, 0]}
    assert nearest(frame(spark, [], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_best_of_a_block_with_ties():
    rng = np.random.default_rng(4)
    x, ids = rng.integers(-1, 2, (300, 3)).astype(float), rng.permutation(300)
    for k in (1, 20, 299, 400):
        got = best(x, ids, x, ids, k)
        for i, q in zip(ids, x):
            want = sorted((-s, j) for j, s in zip(ids, x @ q) if j != i)[:k]
            mine = got[got["query_id"] == i]
            assert sorted(zip(-mine["score"], mine["vec_id"])) == want


def test_crowded_leaves_in_blocks_and_parts(spark, monkeypatch):
    """A leaf full of copies is searched block by block and asked part by part, with the same result."""
    monkeypatch.setattr(vector_tree, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_tree, "PART_QUERIES", 4)
    rows = [(i, [1.0, 3.0] if i % 3 else [i % 7 + 1.0, -1.0]) for i in range(600)]
    assert results(nearest(frame(spark, rows, SCHEMA), F.col("vec_id") % 20 == 0)) == brute(rows, 20)
