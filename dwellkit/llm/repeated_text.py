"""Remove long passages that also stand earlier in the corpus, to the byte.

The index is a family of sorted levels over sampled suffixes. A suffix array of every
byte would take several times the text itself. So texts are cut into stretches instead: every string of
LENGTH bytes is named after the smallest hash among the short strings in it, and
neighbouring strings with one name form a stretch. Equal long strings have equal names, so it is
enough to compare stretches of one name.

Documents come in batches, by rising id. A batch's stretches are sorted by name together with
those of the levels and scanned once. A stretch that stands earlier as a whole is a
repeat as a whole. Where different stretches share a name, they are cut into finer stretches
in the same way, named after longer short strings. Only where these still differ are their strings
compared one by one. The batch then becomes a level, and levels of about equal size are merged.

NULL counts as the empty text. Rows without a document id have no place in the order:
they keep their texts and repeat nothing. Rows with the same id count as the same text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from dwellkit.llm.common import staged
from dwellkit.llm.hashing import mixed, powers
from dwellkit.llm.near_duplicates import chunks

LENGTH = 100
#: Length of the short strings, and how many of them a long one holds.
SHORT = 32
WITHIN = LENGTH - SHORT + 1
#: The same for the finer stretches.
FINE_SHORT = 84
FINE_WITHIN = LENGTH - FINE_SHORT + 1
BATCHES = 2

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.Generator(np.random.PCG64(99)).integers(0, 2**64, 256, dtype=np.uint64)

#: First stretches that must be compared more closely.
UNCLEAR = "first AND (shared OR looped)"

STRETCHES = "name bigint, whole bigint, doc_id bigint, start int, strings int, looped boolean, repeat boolean"
FINE_STRETCHES = "name bigint, whole bigint, doc_id bigint, start int, strings int, repeat boolean, hashes array<bigint>"


class StringHashes:
    """Hashes of any substrings of one text after another."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def read(self, text: bytes) -> None:
        if len(self.up) <= len(text):
            n = 2 * len(text) + 1
            self.up, self.down = powers(n, np.uint64(_BASE)), powers(n, np.uint64(pow(_BASE, -1, 2**64)))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * self.up[:len(text)], out=self.sums[1:])

    def between(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[:len(self.sums)][starts])


def smallest_within(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    rest = width - step
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def looped(short: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Marks the strings whose name stands twice in a row, as in a text that repeats itself within a stretch."""
    # A short string names some long one if it equals the largest name among the long strings that hold it.
    edge = np.zeros(WITHIN - 1, np.uint64)
    largest = ~smallest_within(~np.concatenate([edge, name, edge]), WITHIN)
    names = short[short == largest]
    twice = names[1:][names[1:] == names[:-1]]
    return np.isin(name, twice) if len(twice) else np.zeros(len(name), bool)


def own_names(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Names that no other stretch has: known repeats need no comparing, and many under one name would crowd a task."""
    return mixed(mixed(doc_id.astype(np.uint64)) + start.astype(np.uint64))


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of every text; ``repeat`` marks those that stand earlier in the same chunk of texts."""
    hashes = StringHashes()
    for batch in batches:
        for ids, texts in chunks(batch):
            parts = []
            for doc_id, text in zip(ids.to_pylist(), texts):
                if len(text) < LENGTH or doc_id is None:
                    continue
                hashes.read(text)
                short = hashes.between(slice(0, len(text) - SHORT + 1), slice(SHORT, None))
                name = smallest_within(short, WITHIN)
                start = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
                strings = np.diff(np.append(start, len(name)))
                whole = hashes.between(start, start + strings + LENGTH - 1) + strings.astype(np.uint64)
                parts.append((name[start], whole, np.full(len(start), doc_id), start, strings, looped(short, name)[start]))
            if not parts:
                continue
            name, whole, doc_id, start, strings, loops = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((start, doc_id, whole, name))
            n, w, d, s = name[order], whole[order], doc_id[order], start[order]
            same = np.append(False, (n[1:] == n[:-1]) & (w[1:] == w[:-1]))
            again = np.append(False, (d[1:] == d[:-1]) & (s[1:] == s[:-1]))  # the same row twice repeats nothing
            repeat = same & ~again
            n = np.where(repeat, own_names(d, s), n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(n.view(np.int64)), pa.array(w.view(np.int64)), pa.array(d, pa.int64()), pa.array(s, pa.int32()),
                    pa.array(strings[order], pa.int32()), pa.array(loops[order] & ~repeat), pa.array(repeat),
                ],
                ["name", "whole", "doc_id", "start", "strings", "looped", "repeat"],
            )


def fine_stretches(docs: DataFrame, unclear: DataFrame) -> DataFrame:
    """The stretches of ``unclear`` in finer ones, with the hashes of their single strings.

    Strings that stand earlier in the same text are marked as repeats at once, in runs.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = StringHashes()
        for batch in batches:
            for doc_id, text, spans in zip(*(batch.column(i) for i in range(3))):
                text = text.as_py().encode()
                hashes.read(text)
                wanted = np.zeros(len(text), bool)
                for s in spans.as_py():
                    wanted[s["start"]:s["start"] + s["strings"]] = True
                at = np.flatnonzero(wanted)
                single = hashes.between(at, at + LENGTH)
                repeat = np.zeros(len(at), bool)
                ranked = np.sort(single)
                if (ranked[1:] == ranked[:-1]).any():  # few texts repeat themselves, and finding the places costs more
                    repeat[:] = True
                    repeat[np.unique(single, return_index=True)[1]] = False
                name = smallest_within(hashes.between(slice(0, len(text) - FINE_SHORT + 1), slice(FINE_SHORT, None)), FINE_WITHIN)[at]
                name[repeat] = 0
                first = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (np.diff(at) != 1)))
                strings = np.diff(np.append(first, len(at)))
                start, repeat = at[first], repeat[first]
                whole = hashes.between(start, start + strings + LENGTH - 1) + strings.astype(np.uint64)
                ids = np.full(len(first), doc_id.as_py())
                name = np.where(repeat, own_names(ids, start), name[first])
                kept = np.where(repeat, 0, strings)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(name.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(ids), pa.array(start, pa.int32()),
                        pa.array(strings, pa.int32()), pa.array(repeat),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(0, np.cumsum(kept)), pa.int32()),
                            pa.array(single[np.repeat(~repeat, strings)].view(np.int64)),
                        ),
                    ],
                    ["name", "whole", "doc_id", "start", "strings", "repeat", "hashes"],
                )

    spans = unclear.groupBy("doc_id").agg(F.collect_set(F.struct("start", "strings")).alias("spans"))
    return docs.select("doc_id", "text").join(spans.hint("merge"), "doc_id").mapInArrow(expand, FINE_STRETCHES)


def scan_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over rows sorted by name, whole and place: adds ``first`` and ``shared``, drops repeated rows.

    The first row of a name waits until a different stretch or the next name comes, so one
    row is held however many share the name.
    """

    def flagged(rows: pa.RecordBatch, first: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(first), pa.array(shared)], [*rows.schema.names, "first", "shared"]
        )

    last = waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy() for c in ("name", "whole", "doc_id", "start")]
        name, whole, doc_id, start = (
            np.append(last is None or x[0] != last[i], x[1:] != x[:-1]) for i, x in enumerate(keys)
        )
        last = [x[-1] for x in keys]
        first = name | whole
        kept = first | doc_id | start
        begins = np.flatnonzero(name)
        differs = bool(first[:begins[0] if len(begins) else None].any())
        if waiting is not None and (differs or len(begins)):
            yield flagged(waiting, np.array([True]), np.array([differs]))
            waiting = None
        shared = first & ~name
        if len(begins):
            shared[begins] = np.add.reduceat(first.astype(np.int64), begins) > 1
            if not shared[begins[-1]]:
                waiting, kept[begins[-1]] = batch.slice(begins[-1], 1), False
        yield flagged(batch.filter(pa.array(kept)), first[kept], shared[kept])
    if waiting is not None:
        yield flagged(waiting, np.array([True]), np.array([False]))


def compared(rows: DataFrame) -> DataFrame:
    """Add ``first`` (no equal stretch stands earlier) and, for these, ``shared`` (different ones have their name)."""
    flags = [StructField("first", BooleanType()), StructField("shared", BooleanType())]
    in_order = rows.repartition("name").sortWithinPartitions("name", "whole", "doc_id", "start")
    return in_order.mapInArrow(scan_sorted, StructType([*rows.schema, *flags]))


class PassageIndex:
    """Sorted levels of the stretches seen so far; a new level absorbs those that are not larger."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[tuple[int, DataFrame]] = []

    def scan(self, new: DataFrame) -> DataFrame:
        """The new stretches and those of all levels, compared."""
        known = [level.withColumn("new", F.lit(False)) for _, level in self.levels]
        return compared(reduce(DataFrame.unionByName, known, new.withColumn("new", F.lit(True))))

    def add(self, new: DataFrame) -> None:
        """Keep new first stretches, written and sorted, as a level, merged with all levels of at most their size."""
        size, merged = new.count(), new
        while self.levels and self.levels[-1][0] <= size:
            below, level = self.levels.pop()
            size, merged = size + below, merged.unionByName(level)
        if merged is not new:
            merged = staged(merged.repartition("name").sortWithinPartitions("name", "whole"), "passages")
        self.levels.append((size, merged))


def repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, start, strings): where strings of LENGTH bytes start that also start earlier."""
    index = PassageIndex(docs.sparkSession)
    cuts = docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)] or [0.5])).first()[0] or []
    edges = [None, *sorted(set(cuts))[:batches - 1], None]
    found, unclear = [], []
    columns = ["doc_id", "start", "strings"]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        batch = docs
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        last = i == len(edges) - 2
        wanted = f"repeat OR new AND NOT first OR {UNCLEAR}" + ("" if last else " OR new")
        seen = staged(index.scan(batch.mapInArrow(stretches, STRETCHES)).where(wanted), "scanned")
        found.append(seen.where("repeat OR new AND NOT first").select(columns))
        unclear.append(seen.where(UNCLEAR).select(columns))
        if not last:
            flags = [F.lit(False).alias("looped"), F.lit(False).alias("repeat")]
            index.add(seen.where("new AND first AND NOT repeat").select("name", "whole", *columns, *flags))
    fine = compared(fine_stretches(docs, reduce(DataFrame.union, unclear)))
    fine = staged(
        fine.where("repeat OR shared OR NOT first")
        .select(*columns, "repeat", "first", F.when(F.expr("first AND shared"), F.col("hashes")).alias("hashes")),
        "fine",
    )
    found.append(fine.where("repeat OR NOT first").select(columns))
    singles = fine.where("NOT repeat AND first").select("doc_id", "start", F.posexplode("hashes").alias("at", "hash")).select(
        "hash", "doc_id", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("strings")
    )
    place = F.struct("doc_id", "start")
    firsts = singles.groupBy("hash").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest <> latest")
    found.append(singles.join(firsts, "hash").where(place != F.col("earliest")).select(columns))
    return reduce(DataFrame.union, found)


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): what is left of every text, as bytes."""
    docs = docs.select("doc_id", "text")

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, starts, strings in zip(*(batch.column(i) for i in (1, 2, 3))):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    begin = starts.values.to_numpy()
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + strings.values.to_numpy() + LENGTH - 1, -1)
                gone = np.cumsum(edge)[:-1] > 0
                spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
                out.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            kept, *counts = zip(*out) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    marks = repeats(docs, batches).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("marks"))
    return docs.join(marks.hint("merge"), "doc_id", "left").select(
        "doc_id", "text", "marks.start", "marks.strings"
    ).mapInArrow(cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
