"""Clusters against the plain computation with all distances, in Python integers."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dwellkit.llm import subvector_clusters
from dwellkit.llm.jobs import centroid_clusters


def plain_clusters(rows, k, rounds):
    """(assignment, centroids) for rows of (order, vector), by definition."""
    centroids = [v for _, v in sorted(rows)[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        found = assign()
        for i in range(len(centroids)):
            own = [v for (_, v), (_, j) in zip(rows, found) if i == j]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, d) for d, i in assign()], centroids


def test_groups_lose_nothing(monkeypatch):
    vectors = np.random.default_rng(1).integers(-9, 9, (50, 6))
    table = pa.table([pa.array(range(50)), pa.array(vectors.tolist(), pa.list_(pa.int64()))], ["vec_id", "v"])
    monkeypatch.setattr(subvector_clusters, "GROUP_ROWS", 7)
    groups = [subvector_clusters.CodedGroup(b, 0) for b in subvector_clusters._groups(iter(table.to_batches(max_chunksize=20)))]
    assert [len(g.ids) for g in groups] == [7] * 7 + [1]
    back = np.concatenate([np.concatenate([s[c] for c, s in g._dictionaries()], axis=1) for g in groups])
    assert np.array_equal(back, vectors)


def test_clusters_equal_the_plain_computation(spark):
    rng = random.Random(3)
    vectors = [[rng.choice([-3, -1, 0, 2, 900]) for _ in range(6)] for _ in range(60)] + [[5] * 6] * 30
    rows = [(i if i else None, v, "x") for i, v in enumerate(vectors)]
    # Made-up odd rows that must be left out.
    odd = [(900, None, "x"), (901, [1, 2], "x"), (902, [1, None, 3, 4, 5, 6], "x"), (903, [], "x")]
    data = spark.createDataFrame(rows + odd, "vec_id long, v array<int>, cluster string").repartition(3)
    found = subvector_clusters.cluster_vectors(data, "v", F.col("vec_id"), 6, k=8, rounds=4).collect()
    known = [(math.inf if i is None else i, v) for i, v, _ in rows]
    want, centroids = plain_clusters(known, 8, 4)
    got = {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found}
    assert got == {i: (c, d, centroids[c]) for (i, _, _), (c, d) in zip(rows, want)} and len(found) == len(rows)


def test_fewer_rows_than_centroids_and_none(spark):
    two = spark.createDataFrame([(1, [0, 0]), (2, [4, 4])], "vec_id long, v array<int>")
    found = subvector_clusters.cluster_vectors(two, "v", F.col("vec_id"), 2).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == [(1, 0, 0), (2, 1, 0)]
    assert subvector_clusters.cluster_vectors(two.limit(0), "v", F.col("vec_id"), 2).collect() == []


def test_job_on_odd_vectors(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(64)]) for i in range(70)]
    odd = [(100, None), (101, [0.5] * 63), (102, [float("nan")] + [0.0] * 63), (103, [float("inf")] * 64), (104, [None] * 64)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want, centroids = plain_clusters([(sha(f"2:{i}"), [math.floor(x * 256) for x in v]) for i, v in rows], 40, 5)
    got = {r.vec_id: r for r in centroid_clusters(spark, str(tmp_path)).collect()}
    assert got.keys() == {i for i, _ in rows}
    for (i, _), (cluster, distance) in zip(rows, want):
        own = sum(d for c, d in want if c == cluster)
        digest = sha(",".join(map(str, centroids[cluster])))
        assert tuple(got[i]) == (i, cluster, distance, own, sum(d for _, d in want), digest)
