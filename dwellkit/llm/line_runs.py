"""Drop lines that many documents repeat, with levelled sorted runs of line hashes.

Each batch of documents is matched with the runs so far by a merge join. It then adds a run of its
own: for each of its lines, how many documents hold it up to now and the last of them. Lines that no
run holds yet start there. When a level holds ``fan_out`` runs they are merged into one run of the
next level, so the number of runs grows with the logarithm of the number of batches.

A later batch can make lines of earlier ones repeated, so lines are cut in a last pass, once all
batches are in: a document loses the lines that enough documents hold and a later one keeps.

A line's key is the line without white space at its ends, with A to Z lower-cased. NULL and
empty texts are one empty line, which is too short to be dropped. Rows with a NULL
document id keep all their lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.llm.common import broadcast_if_small, lower_ascii, staged
from dwellkit.sources.versioned import new_run_dir

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
BLANKS = " \t\n\x0b\x0c\r"

RUN_SCHEMA = "h1 bigint, h2 bigint, docs bigint, last_doc bigint"


class LineRuns:
    """The levels of runs under one folder; every run is a Parquet folder sorted by line hash."""

    def __init__(self, spark: SparkSession, path: str, fan_out: int = 2):
        self.spark, self.path, self.fan_out = spark, path.rstrip("/"), fan_out
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        path = f"{self.path}/level={level}/run={self.written}"
        self.written += 1
        run.sortWithinPartitions("h1", "h2").write.parquet(path)
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fan_out:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._merge(merged), level + 1)

    def _merge(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.unionAll, [self.spark.read.schema(RUN_SCHEMA).parquet(p) for p in paths])
        # Counts only grow, so the largest is the latest.
        return runs.groupBy("h1", "h2").agg(F.max("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def _all(self) -> DataFrame | None:
        paths = [p for level in self.levels for p in level]
        return self._merge(paths) if paths else None

    def add(self, lines: DataFrame) -> None:
        """Match one batch of (doc_id, h1, h2) with the runs and add its own; no document may come in two batches."""
        own = lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("last_doc"))
        known = self._all()
        if known is not None:
            known = known.select("h1", "h2", F.col("docs").alias("before"), F.col("last_doc").alias("last_before"))
            own = own.join(known.hint("merge"), ["h1", "h2"], "left").select(
                "h1", "h2", (F.col("docs") + F.coalesce("before", F.lit(0))).alias("docs"),
                F.greatest("last_doc", "last_before").alias("last_doc"),
            )
        self._write(own, 0)

    def repeated(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """(h1, h2, last_doc) of the lines that at least ``min_docs`` documents of all batches hold."""
        return self._all().where(F.col("docs") >= min_docs).drop("docs")


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, pos, h1, h2) of every line long enough to be dropped; the two hashes make 128 bits."""
    key = lower_ascii(F.btrim(F.col("line"), F.lit(BLANKS)))
    return (
        docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .withColumn("line", key)
        .where(F.length("line") >= min_chars)
        .select("doc_id", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES
) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, plus ``n_lines`` (before) and ``n_dropped``."""
    spark = docs.sparkSession
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    lines = staged(line_hashes(docs, min_chars).withColumn("part", part), "line-hashes")
    runs = LineRuns(spark, new_run_dir(spark, "line-runs"))
    for i in range(batches):
        runs.add(lines.where(F.col("part") == i))
    repeated = broadcast_if_small(staged(runs.repeated(min_docs), "repeated-lines"))
    dropped = (
        lines.join(repeated, ["h1", "h2"])
        .where(F.col("doc_id") < F.col("last_doc"))
        .groupBy(F.col("doc_id").alias("cut_id")).agg(F.array_sort(F.collect_set("pos")).alias("cut"))
    )
    # Texts are split once, below the join; the lines between two cuts are then taken as slices.
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    each = docs.select(F.col("doc_id").alias("id"), others.alias("row"), F.split("text", "\n").alias("each"))

    def between(k: Column) -> Column:
        start = F.coalesce(F.get("cut", k - 1) + 1, F.lit(0))
        return F.slice("each", start + 1, F.coalesce(F.get("cut", k), F.size("each")) - start)

    kept = F.when(F.col("cut").isNull(), F.col("each")).otherwise(
        F.flatten(F.transform(F.sequence(F.lit(0), F.size("cut")), between))
    )
    return each.join(dropped, F.col("id") == F.col("cut_id"), "left").select(
        *[F.array_join(kept, "\n").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
        F.when(F.col("each").isNull(), 1).otherwise(F.size("each")).cast("long").alias("n_lines"),
        F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).cast("long").alias("n_dropped"),
    )
