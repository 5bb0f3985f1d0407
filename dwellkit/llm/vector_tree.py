"""Approximate nearest neighbours by largest inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample, but every vector is filed under a leaf. A query walks
the tree best bin first: a priority queue holds the branches met so far, and the closest one
is opened next. How many leaves a query visits is calibrated: true neighbours
of some sampled vectors are found by brute force over all rows, and visits are widened
until TARGET of them are reached.

Vectors get one more coordinate that makes them all equally long; then the largest inner product
is also the smallest distance. NULL and zero vectors and those with NULL or non-finite
components take no part, nor do vectors of another length than most. Crowded leaves are
searched in blocks of bounded size, by their queries in parts of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.llm.common import staged

#: The most vectors that the tree is fitted on.
SAMPLE = 20_000
#: Vectors of the sample in a leaf. With finer leaves, a search opens as many more of them for the same recall.
LEAF = 64
BRANCHES = 8
CALIBRATION_QUERIES = 100
TARGET = 0.98
#: The most vectors, and about the most queries, that meet in one group.
BLOCK_ROWS = 4096
PART_QUERIES = 4096
#: Queries that are scored at once within a group.
SCORED_AT_ONCE = 256


@dataclass
class VectorTree:
    """Nodes with their centres; ``children`` of a leaf is empty and ``leaf`` its number."""

    longest: float
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def lifted(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Add the coordinate that makes stored vectors equally long; queries have 0 there."""
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest**2 - (x**2).sum(axis=1), 0))
        return np.column_stack([x, rest])

    def grow(self, x: np.ndarray, rng: np.random.Generator) -> int:
        """Add the node of some lifted vectors, with all below it, and return its number."""
        node = len(self.centres)
        self.centres.append(x.mean(axis=0) if len(x) else np.zeros(x.shape[1]))
        self.children.append([])
        self.leaf.append(-1)
        part = k_means(x, BRANCHES, rng) if len(x) > LEAF else np.zeros(len(x), int)
        if part.max(initial=0) == 0:
            self.leaf[node] = self.leaves
            self.leaves += 1
        else:
            self.children[node] = [self.grow(x[part == i], rng) for i in np.unique(part)]
        return node

    def file(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each lifted vector, by the closest centre on every level."""
        out, todo = np.zeros(len(x), int), [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            below = self.children[node]
            if not below:
                out[rows] = self.leaf[node]
            elif len(rows):
                near = distances(x[rows], np.array([self.centres[i] for i in below])).argmin(axis=1)
                todo += [(child, rows[near == i]) for i, child in enumerate(below)]
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first, for one lifted query."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if below := self.children[node]:
                near = distances(query[None, :], np.array([self.centres[i] for i in below]))[0]
                for pair in zip(near.tolist(), below):
                    heapq.heappush(queue, pair)
            else:
                yield self.leaf[node]


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances but for the length of ``x``, which is the same for all centres."""
    return (centres**2).sum(axis=1) - 2 * x @ centres.T


def k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centres = np.unique(x[rng.choice(len(x), min(4 * k, len(x)), replace=False)], axis=0)
    centres = centres[rng.permutation(len(centres))[:k]]
    for _ in range(rounds):
        part = distances(x, centres).argmin(axis=1)
        centres = np.array([x[part == i].mean(axis=0) if (part == i).any() else c for i, c in enumerate(centres)])
    return distances(x, centres).argmin(axis=1)


def best(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of these rows, itself excepted, in no order; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    x, ids = x[order], ids[order]
    out = [pd.DataFrame({"query_id": query_ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})]
    for start in range(0, len(queries), SCORED_AT_ONCE):
        asked = query_ids[start:start + SCORED_AT_ONCE]
        scores = queries[start:start + SCORED_AT_ONCE] @ x.T
        scores[asked[:, None] == ids] = -np.inf
        taken = scores > -np.inf
        if len(ids) > k:
            least = np.partition(scores, -k, axis=1)[:, -k, None]
            above, level = scores > least, scores == least
            taken &= above | (level & (level.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))
        query, row = np.nonzero(taken)
        out.append(pd.DataFrame({"query_id": asked[query], "vec_id": ids[row], "score": scores[query, row]}))
    return pd.concat(out)


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


FOUND = "query_id bigint, vec_id bigint, score double"


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of each row for which ``is_query`` holds."""
    spark = vectors.sparkSession
    v = F.col("embedding")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    vectors = vectors.where(v.isNotNull() & usable & F.col("vec_id").isNotNull()).select(
        "vec_id", v.cast("array<double>").alias("embedding"), is_query.alias("is_query")
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    common = vectors.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    usual = common.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors = vectors.where(F.size("embedding") == usual["length"])

    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    tree = VectorTree(usual["longest"])
    tree.grow(tree.lifted(matrix(sample["embedding"])), np.random.default_rng(1))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.file(tree.lifted(matrix(batch["embedding"]))))

    index = staged(
        vectors.mapInPandas(file, "vec_id bigint, embedding array<double>, is_query boolean, leaf int"), "vectors"
    )
    sizes = dict(index.groupBy("leaf").count().collect())  # at most as many as the tree has leaves
    visits = calibrated_visits(index, tree, sample.head(CALIBRATION_QUERIES), k)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for query_id, query in zip(batch["vec_id"], batch["embedding"]):
                rows = 0
                for n, leaf in enumerate(tree.visit(tree.lifted(np.array([query]), query=True)[0])):
                    if n >= visits and rows > k:
                        break
                    rows += sizes.get(leaf, 0)
                    if leaf in sizes:
                        out.append((query_id, leaf))
            yield pd.DataFrame(out, columns=["query_id", "leaf"])

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best(matrix(asked["query"]), asked["query_id"].to_numpy(), matrix(rows["embedding"]), rows["vec_id"].to_numpy(), k)

    queries = index.where("is_query").select("vec_id", "embedding")
    routes = staged(queries.mapInPandas(route, "query_id bigint, leaf int"), "routes")
    asked = dict(routes.groupBy("leaf").count().collect())  # at most as many as the tree has leaves
    dealt = F.broadcast(spark.createDataFrame(
        [(leaf, -(-n // BLOCK_ROWS), -(-asked[leaf] // PART_QUERIES)) for leaf, n in sizes.items() if leaf in asked],
        "leaf int, blocks int, parts int",
    ))

    def one_of(number: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(number)).cast("int")

    def each_of(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    # Every part of a leaf's queries meets every block of its vectors.
    asking = routes.join(queries.withColumnRenamed("embedding", "query"), F.col("query_id") == F.col("vec_id")).join(dealt, "leaf")
    asking = asking.select("leaf", "query_id", "query", one_of("parts").alias("part"), each_of("blocks").alias("block"))
    filed = index.join(dealt, "leaf").select("leaf", "vec_id", "embedding", one_of("blocks").alias("block"), each_of("parts").alias("part"))
    group = ["leaf", "block", "part"]
    found = asking.groupBy(*group).cogroup(filed.groupBy(*group)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def calibrated_visits(index: DataFrame, tree: VectorTree, queries: pd.DataFrame, k: int) -> int:
    """The fewest leaves per query that hold TARGET of the true neighbours of some sampled vectors."""
    asked, ids = matrix(queries["embedding"]), queries["vec_id"].to_numpy()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = best(asked, ids, matrix(batch["embedding"]), batch["vec_id"].to_numpy(), k)
                yield near.merge(batch[["vec_id", "leaf"]], on="vec_id")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = index.select("vec_id", "embedding", "leaf").mapInPandas(scan, FOUND + ", leaf int")
    true = true.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "leaf").toPandas()
    place = {
        i: {leaf: n for n, leaf in enumerate(tree.visit(tree.lifted(q[None, :], query=True)[0]), 1)} for i, q in zip(ids, asked)
    }
    needed = sorted(place[i][leaf] for i, leaf in zip(true["query_id"], true["leaf"]))
    return needed[min(len(needed) - 1, int(TARGET * len(needed)))] if needed else 1
