"""Mix sources to target weights, by thresholds on document hashes.

Each source has a target of words, and its documents are taken zero, one or more times to come near it.
As many whole passes over the source as the target allows come first. The rest is a budget for one
more, partial pass: the documents whose hash lies below the source's cut are in it.

The cut is found without sorting documents. Words are summed by source and hash bucket, the
running sum shows in which bucket the budget ends, and only that bucket is summed again by finer
hashes, until it holds one document. A source thus misses its target by half a document at most.

The hash is that of a row's id and text, so runs repeat exactly, and copies of a row share their fate. NULL ids,
NULL sources (a source of their own, the last in order) and NULL texts (no words) are allowed. Documents without words count as taken
or not like others, with no words. Other columns are ignored by ``mix`` and kept by ``draw``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.llm.common import staged

#: Relative weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words in the mix for each word in all sources.
SHARE = 1.5
#: No document is taken more often.
MOST_COPIES = 2

BLANKS = " \t\n\x0b\x0c\r"
HASH_BITS = 60
STEP_BITS = 12


def word_count(text: str) -> Column:
    """Words between white space; 0 for NULL."""
    inked = F.btrim(F.col(text), F.lit(BLANKS))
    return F.when(F.length(inked) > 0, F.size(F.split(inked, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def _place() -> Column:
    """A row's place among the others, from 0 to 2 ** HASH_BITS - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def _numbered(sources: DataFrame) -> DataFrame:
    """Add each source's ``number`` in code point order, NULL last. Each range of sources is counted apart."""
    order = F.col("source").asc_nulls_last()
    ranges = staged(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "mix-sources")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return ranges.withColumn("number", within).join(before, "part").withColumn("number", F.col("number") + F.col("before")).drop("part", "before")


def source_targets(
    rows: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """(source, source_size, target): what each source gives to the mix, in words.

    Sources share ``share`` times all words by weight. None gives more than ``most`` times its own words;
    what it can't give is shared among the others by weight, until none is above.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.lit(list(weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = staged(_numbered(sizes).select("source", "source_size", weight.alias("weight")), "mix-weights")
    limit = F.col("source_size") * most
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level = 0.0  # words for each unit of weight, raised until no further source reaches its limit
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        taken, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        higher = (share * total - taken) / open_weight if open_weight else math.inf
        if higher <= level:
            break
        level = higher
    return sources.select("source", "source_size", F.least(limit.cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def source_cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with each source's ``passes`` over all its documents and the ``cut`` of its partial pass."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes)
    edges = targets.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget")).where("budget > 0")
    edges = edges.withColumn("prefix", F.lit(0).cast("long"))
    for left in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        # Sum the bucket in which each budget ends by the next bits of the hash.
        e = edges.select(F.col("source").alias("of"), "prefix", "budget")
        inside = rows.join(e, rows["source"].eqNullSafe(e["of"]) & (F.shiftright("place", left + STEP_BITS) == F.col("prefix")))
        buckets = inside.groupBy("source", "budget", F.shiftright("place", left).alias("prefix")).agg(
            F.sum("size").alias("size"), F.count("*").alias("docs")
        )
        after = F.sum("size").over(Window.partitionBy("source").orderBy("prefix"))
        edges = staged(
            buckets.withColumn("after", after).where("after - size <= budget AND budget < after")
            .select("source", "prefix", (F.col("budget") - F.col("after") + F.col("size")).alias("budget"), "size", "docs"),
            "mix-edges",
        )
        if (edges.agg(F.max("docs")).first()[0] or 1) == 1:
            break
    nearer = (F.col("size") < 2 * F.col("budget")).cast("long")
    cuts = edges.select(F.col("source").alias("of"), F.shiftleft(F.col("prefix") + nearer, left).alias("cut"))
    return targets.join(cuts, targets["source"].eqNullSafe(cuts["of"]), "left").select(
        *targets.columns, F.coalesce("cut", F.lit(0)).alias("cut")
    )


def _cuts(docs: DataFrame, *options) -> tuple[DataFrame, DataFrame]:
    """The measured rows of ``docs`` and each source's cut."""
    rows = staged(docs.select("doc_id", "source", word_count("text").alias("size"), _place().alias("place")), "mix-rows")
    return rows, staged(source_cuts(rows, source_targets(rows, *options)).withColumnRenamed("source", "of"), "mix-cuts")


def _copies(place: Column) -> Column:
    return (F.col("passes") + (place < F.col("cut")).cast("int")).cast("int")


def mix(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often the mix takes each document."""
    rows, cuts = _cuts(docs, weights, share, most)
    return rows.join(cuts, rows["source"].eqNullSafe(cuts["of"])).select(
        "doc_id", "source", "size", "source_size", "target", _copies(F.col("place")).alias("copies")
    )


def draw(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    _, cuts = _cuts(docs, weights, share, most)
    whole = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), _place().alias("place"))
    return whole.join(cuts, whole["from"].eqNullSafe(cuts["of"])).select(
        "row", F.explode(F.array_repeat(F.lit(1), _copies(F.col("place"))))
    ).select("row.*")
