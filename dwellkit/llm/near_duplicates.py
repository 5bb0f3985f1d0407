"""Group near-duplicate documents with a forest of sorted MinHash signatures.

Texts with equal sets of word runs are first reduced to one representative. Each
representative has one signature per tree of the forest. Every tree is the sorted order of
its signatures: documents with the longest common prefix stand next to each other,
so a crowded region is compared at a greater depth than a sparse one. Neighbours
that share a minimal prefix are candidates. A small sketch rules out those that cannot
be similar enough, and the full sets of word runs decide about the rest.

The best candidate of each document is confirmed first. Candidates within one group
of confirmed documents can change nothing any more, all others are confirmed too.
A neighbour lost at the edge of a partition in one tree stands elsewhere in the others.

Where more documents share a minimal prefix than neighbours are compared, a document can stand far
from the only one it resembles. As long as such a crowd belongs to several groups, its
documents are compared with the one that has most links, and what is still apart then is compared in
full, block by block. So every two similar documents that share a minimal prefix in
any tree end up in one group; at a similarity of 0.75 all but 2 in 10,000 pairs share one.

NULL, empty and blank texts have no word runs and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.common import staged
from dwellkit.llm.hashing import mixed, shingles, word_hashes

SIMILARITY = 75  # per cent
TREES = 16
DEPTH = 8
#: Neighbours must agree in so many hashes of a tree, and lie at most REACH places apart.
LEAST_DEPTH = 3
REACH = 8
#: Of the 128 two-bit values in the sketches of two sets with similarity 0.75, 104 agree on average, with a deviation of 4.4.
LEAST_SKETCH = 84
#: Crowds are compared in blocks of about so many word runs, where each document counts for at least DOC_RUNS.
BLOCK_RUNS = 1_000_000
DOC_RUNS = 500

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CHUNK_BYTES = 2_000_000

SIGNATURES = "doc_id bigint, n_shingles bigint, set1 bigint, set2 bigint, sketch binary, trees array<binary>"


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """(doc ids, texts) of a batch, in pieces of about CHUNK_BYTES or one text."""
    start, size, texts = 0, 0, []
    for text in batch.column(1).cast(pa.binary()):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= CHUNK_BYTES:
            yield batch.column(0).slice(start, len(texts)), texts
            start, size, texts = start + len(texts), 0, []
    if texts:
        yield batch.column(0).slice(start, len(texts)), texts


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set size, set hash, sketch and tree signatures of each text."""
    for batch in batches:
        for ids, texts in chunks(batch):
            runs, firsts = shingles(*word_hashes(texts))
            sets = [np.unique(runs[a:b]) for a, b in zip(firsts, firsts[1:])]
            counts = np.array([len(s) for s in sets])
            full = np.flatnonzero(counts)
            least = np.zeros((len(texts), TREES * DEPTH), np.uint32)
            set1, set2 = np.zeros(len(texts), np.uint64), np.zeros(len(texts), np.uint64)
            if len(full):
                every = np.concatenate([sets[i] for i in full])
                begins = np.cumsum(counts[full]) - counts[full]
                set1[full] = np.add.reduceat(mixed(every + np.uint64(1)), begins)
                set2[full] = np.add.reduceat(mixed(every ^ np.uint64(0x5555)), begins)
                for k, factor in enumerate(_FACTORS):
                    least[full, k] = np.minimum.reduceat(((every * factor) >> np.uint64(32)).astype(np.uint32), begins)
            two = (mixed(least.astype(np.uint64)) & np.uint64(3)).astype(np.uint8).reshape(len(texts), -1, 4)
            sketch = (two * np.array([1, 4, 16, 64], np.uint8)).sum(axis=2, dtype=np.uint8)
            trees = least.astype(">u4").tobytes()
            trees = [trees[i:i + 4 * DEPTH] for i in range(0, len(trees), 4 * DEPTH)]
            yield pa.RecordBatch.from_arrays(
                [
                    ids, pa.array(counts, pa.int64()), pa.array(set1.view(np.int64)), pa.array(set2.view(np.int64)),
                    pa.array([s.tobytes() for s in sketch], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, len(trees) + 1, TREES, dtype=np.int32), pa.array(trees, pa.binary())),
                ],
                ["doc_id", "n_shingles", "set1", "set2", "sketch", "trees"],
            )


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among the sorted (tree, path, doc_id, sketch) rows of one partition."""
    rest = None
    for batch in batches:
        n = len(batch)
        path = np.frombuffer(b"".join(batch.column("path").to_pylist()), np.uint32).reshape(n, DEPTH)[:, :LEAST_DEPTH]
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(n, -1)
        rows = [batch.column("tree").to_numpy()[:, None], path, sketch, batch.column("doc_id").to_numpy()]
        if rest is not None:
            rows = [np.concatenate(x) for x in zip(rest, rows)]
        old = 0 if rest is None else len(rest[0])
        rest = [x[-REACH:] for x in rows]
        tree, path, sketch, ids = rows
        found = []
        for step in range(1, REACH + 1):
            first = max(old - step, 0)  # pairs of two rows from before are known already
            a, b = slice(first, max(len(ids) - step, first)), slice(first + step, None)
            near = np.flatnonzero((tree[a] == tree[b]).all(axis=1) & (path[a] == path[b]).all(axis=1))
            left, right = near + first, near + first + step
            differ = sketch[left] ^ sketch[right]
            differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
            same = TREES * DEPTH - np.bitwise_count(differ).sum(axis=1, dtype=np.int32)
            keep = same >= LEAST_SKETCH
            found.append((ids[left[keep]], ids[right[keep]], same[keep]))
        a, b, same = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(same, pa.int32())], ["a", "b", "same"]
        )


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, runs): each text's full set of word-run hashes, sorted and packed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in chunks(batch):
                runs, firsts = shingles(*word_hashes(texts))
                packed = [np.unique(runs[a:b]).tobytes() for a, b in zip(firsts, firsts[1:])]
                yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary())], ["doc_id", "runs"])

    return docs.select("doc_id", "text").mapInArrow(pack, "doc_id bigint, runs binary")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs (a, b, ...) whose full sets are similar enough."""
    columns = pairs.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * both >= similarity * (len(x) + len(y) - both))
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("x")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("y")), "b")
        .mapInArrow(compare, pairs.schema)
    )


def with_least(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest ``b`` of each ``a``; a join, so that Spark can split the links of a crowded node."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def settled(edges: DataFrame) -> bool:
    """Whether every node has one edge, and that leads to a node without one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("leads")).union(edges.select("b", F.lit(0)))
    leads = ends.groupBy("node").agg(F.sum("leads").alias("leads"), F.min("leads").alias("least"))
    return leads.where("leads > 1 OR leads = 1 AND least = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach; roots themselves have no row.

    Alternates two steps until all links lead straight to a root: every node's larger neighbours are
    linked to its smallest one, then its smaller neighbours are. Each step keeps
    what is connected, never adds links, and halves long chains.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not settled(edges):
        both = edges.union(edges.select("b", "a"))
        large = with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        small = with_least(large)
        edges = staged(
            small.select("a", "m").union(small.select("b", "m")).where("a <> m").distinct().toDF("a", "b"), "links"
        )
    return edges.toDF("node", "root")


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The (node, root) rows of ``groups`` after their roots are linked; only roots are walked again."""
    merged = components(links)
    moved = groups.join(merged.toDF("root", "least"), "root", "left").select("node", F.coalesce("least", "root").alias("root"))
    return moved.union(merged)


def crowds(rows: DataFrame) -> DataFrame:
    """(place, doc_id, runs) for each minimal prefix that more documents share than are compared as neighbours."""
    place = F.xxhash64("tree", F.substring("path", 1, 4 * LEAST_DEPTH))
    placed = rows.select(place.alias("place"), "doc_id", (F.col("n_shingles") + DOC_RUNS).alias("runs"))
    full = placed.groupBy("place").agg(F.count("*").alias("n")).where(F.col("n") > REACH + 1)
    return placed.join(full.select("place").hint("merge"), "place", "left_semi")


def divided(crowd: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of crowds that belong to several groups, with their ``root``, the crowd's largest group and both sizes."""
    own = crowd.join(groups.toDF("doc_id", "root").hint("merge"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    sizes = own.groupBy("place", "root").agg(F.sum("runs").alias("size"))
    places = sizes.groupBy("place").agg(
        F.max_by("root", "size").alias("main"), F.sum("size").alias("whole"), (F.sum("size") - F.max("size")).alias("others")
    )
    return own.join(places.where("others > 0").hint("merge"), "place")


def hub_links(crowd: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the groups of a crowd that its document with most ``links`` confirms."""
    ends = links.select(F.col("a").alias("doc_id")).union(links.select("b")).groupBy("doc_id").agg(F.count("*").alias("links"))
    hubs = (
        crowd.join(ends.hint("merge"), "doc_id", "left").groupBy("place")
        .agg(F.max_by(F.struct("doc_id", "root"), F.struct(F.coalesce("links", F.lit(0)), "doc_id")).alias("hub"))
    )
    pairs = crowd.join(hubs.hint("merge"), "place").where("root <> hub.root").select(
        F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"), F.col("root").alias("a_root"), F.col("hub.root").alias("b_root")
    )
    return confirmed(pairs.distinct(), sets).select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))


def shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many word runs each two of the sets have in common."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    counts = np.diff(np.append(first, len(every)))
    common = counts > max(n // 32, 1)
    shared = np.zeros((n, n), np.float32)
    # Runs that many sets hold are multiplied as a matrix, the others are counted pair by pair.
    column = np.repeat(np.where(common, np.cumsum(common) - 1, -1), counts)
    for start in range(0, int(common.sum()), 2048):
        here = (column >= start) & (column < start + 2048)
        held = np.zeros((n, 2048), np.float32)
        held[owner[here], column[here] - start] = 1
        shared += held @ held.T
    left = np.repeat(np.where(common, 0, counts - 1), counts) - np.where(column < 0, np.arange(len(every)) - np.repeat(first, counts), 0)
    at, step = np.flatnonzero(left > 0), 1
    while len(at):
        np.add.at(shared, (owner[at], owner[at + step]), np.float32(1))
        np.add.at(shared, (owner[at + step], owner[at]), np.float32(1))
        step += 1
        at = at[left[at] >= step]
    return shared


def link_block(block: pa.Table) -> pa.Table:
    """Links that join the groups of a block's similar documents, at most one for each group."""
    roots, group = np.unique(block.column("root").to_numpy(), return_inverse=True)
    sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in block.column("set")]
    sizes = np.array([len(s) for s in sets])
    both = shared_runs(sets)
    x, y = np.nonzero((100 + SIMILARITY) * both.astype(np.float64) >= SIMILARITY * (sizes[:, None] + sizes))
    x, y = group[x], group[y]
    least, before = np.arange(len(roots)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, x, before[y])
    moved = np.flatnonzero(least != np.arange(len(roots)))
    return pa.table({"a": roots[moved], "b": roots[least[moved]]})


def block_links(crowd: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the groups of each crowd, from comparing all documents outside its largest group with all others."""
    parts = lambda size: F.ceil(F.col(size) / BLOCK_RUNS).cast("int")
    part = lambda seed, n: F.pmod(F.xxhash64("doc_id", F.lit(seed)), n).cast("int")
    whole, others = parts("whole"), parts("others")
    down = F.transform(F.sequence(F.lit(0), others - 1), lambda i: i * whole + part(1, whole))
    across = F.transform(F.sequence(F.lit(0), whole - 1), lambda i: part(2, others) * whole + i)
    cells = F.when(F.col("root") == F.col("main"), down).otherwise(F.array_union(down, across))
    return (
        crowd.select("place", "doc_id", "root", F.explode(cells).alias("cell"))
        .join(sets.withColumnRenamed("runs", "set").hint("merge"), "doc_id")
        .groupBy("place", "cell").applyInArrow(link_block, "a bigint, b bigint")
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): per document its number of word runs and its group's smallest id."""
    docs = docs.select("doc_id", "text")
    signed = staged(docs.mapInArrow(sign, SIGNATURES), "signatures")
    alike = staged(
        signed.where("n_shingles > 0").groupBy("set1", "set2")
        .agg(F.min("doc_id").alias("rep"), F.min("n_shingles").alias("n_shingles"), F.min_by(F.struct("sketch", "trees"), "doc_id").alias("own")),
        "representatives",
    )
    rows = alike.select(F.col("rep").alias("doc_id"), "n_shingles", "own.sketch", F.posexplode("own.trees").alias("tree", "path"))
    pairs = staged(
        rows.drop("n_shingles").repartitionByRange("tree", "path", "doc_id").sortWithinPartitions("tree", "path", "doc_id")
        .mapInArrow(neighbours, "a bigint, b bigint, same int").groupBy("a", "b").agg(F.max("same").alias("same")),
        "candidates",
    )
    ends = pairs.union(pairs.select("b", "a", "same"))
    # The number of candidates grows with the corpus, so they are never broadcast, however few there are.
    crowd = staged(crowds(rows), "crowds")
    involved = ends.select(F.col("a").alias("doc_id")).union(crowd.select("doc_id")).distinct().hint("merge")
    sets = staged(shingle_sets(docs.join(involved, "doc_id", "left_semi")), "sets")
    best = ends.groupBy("a").agg(F.max_by("b", F.struct("same", "b")).alias("b"))
    first = staged(confirmed(best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets), "confirmed")
    roots = components(first)
    root = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
    apart = (
        pairs.join(root("a"), "a", "left").join(root("b"), "b", "left")
        .select("a", "b", F.coalesce("a_root", "a").alias("a_root"), F.coalesce("b_root", "b").alias("b_root"))
        .where("a_root <> b_root")
    )
    links = confirmed(apart, sets).select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
    groups = staged(merged_groups(roots, links), "groups")
    open_crowds = staged(divided(crowd, groups), "open-crowds")
    if not open_crowds.isEmpty():
        groups = staged(merged_groups(groups, hub_links(open_crowds, first, sets)), "groups")
        groups = merged_groups(groups, block_links(divided(crowd, groups), sets))
    member = alike.join(groups, alike["rep"] == groups["node"], "left").select(
        "set1", "set2", F.coalesce("root", "rep").alias("component_id")
    )
    return signed.select("doc_id", "n_shingles", "set1", "set2").join(member, ["set1", "set2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
