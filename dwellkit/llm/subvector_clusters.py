"""Cluster integer vectors around centroids, with dictionaries of their subvectors.

Vectors are cut into blocks of BLOCK dimensions, and each block is replaced by a code into the
dictionary of its distinct subvectors, which loses nothing. The dictionaries belong to groups of
up to GROUP_ROWS vectors, so they are as bounded as the groups, whatever the data. In each round
the distances from every distinct subvector to the centroids are computed once, and a vector's
distances are the sums of those of its codes. All of this is exact integer arithmetic, as
long as components lie within +-2 ** 27.

Only the centroids and their sums reach the driver. The vectors stay in the table of
coded groups, which is written once; a lost executor repeats single groups.

Rows whose vector is NULL, has another length than ``width`` or holds NULLs are left out. Repeated rows count each
time, and ids may be NULL or repeated; they only name rows. Fewer rows than centroids give fewer centroids, an empty table none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.common import staged

BLOCK = 2
GROUP_ROWS = 16_384
GROUPS = "ids array<bigint>, codes array<int>, first array<int>, subvectors array<bigint>"


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, first, subvectors): a code for each block and vector, and the blocks' dictionaries one after the other.

    ``first`` holds where each dictionary begins, and codes count from there.
    """
    codes, first, subvectors = [], [], []
    known = 0
    for start in range(0, vectors.shape[1], BLOCK):
        block = vectors[:, start:start + BLOCK]
        code = np.zeros(len(block), np.int64)
        for column in block.T:
            values, place = np.unique(column, return_inverse=True)
            _, one, code = np.unique(code * len(values) + place, return_index=True, return_inverse=True)
        codes.append(code)
        first.append(known)
        known += len(one)
        subvectors.append(block[one])
    return np.array(codes, np.int32), np.array(first, np.int32), np.concatenate(subvectors)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    one = lambda x, kind: pa.array([x], pa.list_(kind))

    def group(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids = table.column(0).combine_chunks()
        vectors = table.column(1).combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        codes, first, subvectors = encode(vectors)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), one(codes.ravel(), pa.int32()),
             one(first, pa.int32()), one(subvectors.ravel(), pa.int64())],
            ["ids", "codes", "first", "subvectors"],
        )

    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, GROUP_ROWS - rows)
            held.append(part)
            rows += part.num_rows
            batch = batch.slice(part.num_rows)
            if rows == GROUP_ROWS:
                yield group(held)
                held, rows = [], 0
    if rows:
        yield group(held)


class CodedGroup:
    """One group of coded vectors inside a task."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        values = [batch.column(c)[row].values for c in range(4)]
        self.ids = values[0]
        codes, self.first, subvectors = (x.to_numpy() for x in values[1:])
        self.codes = codes.reshape(len(self.first), -1)
        self.subvectors = subvectors.reshape(-1, BLOCK)

    def _dictionaries(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(self.codes, np.split(self.subvectors, self.first[1:]))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (the smaller number of equally near ones) and the squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for i, (codes, subvectors) in enumerate(self._dictionaries()):
            parts = centroids[:, i * BLOCK:(i + 1) * BLOCK]
            total += sum((s[:, None] - c) ** 2 for s, c in zip(subvectors.T, parts.T))[codes]
        return total.argmin(axis=1), total.min(axis=1)

    def sums(self, clusters: np.ndarray, k: int) -> np.ndarray:
        """For each cluster the number of its vectors, then the sum of each component."""
        order = np.argsort(clusters, kind="stable")
        used, first = np.unique(clusters[order], return_index=True)
        out = np.zeros((k, 1 + len(self.codes) * BLOCK), np.int64)
        out[:, 0] = np.bincount(clusters, minlength=k)
        for i, (codes, subvectors) in enumerate(self._dictionaries()):
            at = 1 + i * BLOCK
            out[used, at:at + BLOCK] = np.add.reduceat(subvectors[codes[order]], first)
        return out


def _next_centroids(groups: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded down mean of each centroid's vectors; a centroid without any stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for row in range(batch.num_rows):
                group = CodedGroup(batch, row)
                total = total + group.sums(group.nearest(centroids)[0], len(centroids))
        if not isinstance(total, int):
            cluster, part = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, part, total)], ["cluster", "part", "total"])

    totals = np.zeros((len(centroids), 1 + centroids.shape[1]), object)
    for r in groups.mapInArrow(sums, "cluster bigint, part bigint, total bigint").groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
        totals[r.cluster, r.part] = r.total
    return np.array([t[1:] // t[0] if t[0] else c for t, c in zip(totals, centroids)], np.int64).reshape(centroids.shape)


def cluster_vectors(
    vectors: DataFrame, vector: str, start_order: Column, width: int, k: int = 40, rounds: int = 5
) -> DataFrame:
    """(vec_id, cluster, distance, centroid) of every row of ``vectors`` whose ``vector`` has ``width`` components.

    ``vector`` is a column of integer arrays. The first ``k`` rows by ``start_order`` are the first
    centroids, equal ones by their vectors. Each of the ``rounds`` assigns every vector and moves the centroids.
    """
    if width % BLOCK:
        raise ValueError(f"the width must be a multiple of {BLOCK}")
    whole = F.forall(vector, lambda x: x.isNotNull()) & (F.size(vector) == width)
    rows = vectors.where(whole).select("vec_id", F.col(vector).cast("array<bigint>").alias("v"), start_order.alias("place"))
    first = rows.orderBy(F.col("place").asc_nulls_last(), "v").limit(k).collect()
    centroids = np.array([r.v for r in first], np.int64).reshape(-1, width)
    groups = staged(rows.select("vec_id", "v").mapInArrow(_groups, GROUPS), "vector-groups")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(groups, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                group = CodedGroup(batch, row)
                cluster, distance = group.nearest(centroids)
                yield pa.RecordBatch.from_arrays(
                    [group.ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    assigned = groups.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")
    # One row for each of the k centroids.
    named = vectors.sparkSession.createDataFrame(
        [(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>"
    )
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "centroid")
