"""Running totals over a long ordered sequence, computed in two levels.

A running sum over a whole table ordered by time would need every row in one
task. Instead rows are cut into coarse buckets along the order (hours of a
timestamp, say): each bucket's total is computed in parallel, a small window
over the bucket totals gives each bucket the sum of all earlier buckets, and
a window inside each bucket adds the running sum within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.sources.staging import staged


def running_sum(df: DataFrame, value, order, bucket: Column, out, partition=(),
                inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows ordered before (and, if
    ``inclusive``, at) each row, within ``partition``.

    ``value`` and ``out`` may be lists of equal length to sum several
    columns in one pass. ``bucket`` must be non-decreasing along ``order``
    within a partition; ``order`` must be a total order within a partition.
    """
    return _running(df, value, order, bucket, out, partition, inclusive, "sum")


def running_max(df: DataFrame, value, order, bucket: Column, out, partition=(),
                inclusive: bool = True) -> DataFrame:
    """Like ``running_sum`` with ``max``: NULL where no earlier row exists."""
    return _running(df, value, order, bucket, out, partition, inclusive, "max")


def running_aggregates(df: DataFrame, specs: dict, order, bucket: Column, partition=(),
                       inclusive: bool = True) -> DataFrame:
    """Several running aggregates in one pass: ``specs`` maps out -> (how, value)
    with ``how`` in sum, min, max. Same rules as ``running_sum``."""
    outs = list(specs)
    return _running(df, [specs[o][1] for o in outs], order, bucket, outs, partition, inclusive,
                    [specs[o][0] for o in outs])


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}
_COMBINE = {"sum": lambda a, c: a + c, "max": F.greatest, "min": F.least}


def _running(df, value, order, bucket, out, partition, inclusive, how):
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    hows = [how] * len(values) if isinstance(how, str) else list(how)
    partition = list(partition)

    def zero(c, h):
        return F.coalesce(c, F.lit(0)) if h == "sum" else c

    # One shuffle on (partition, bucket) feeds both the bucket totals and the
    # in-bucket pass; Spark reuses it, so the input is computed once.
    b = df.withColumn("_bucket", bucket).repartition(*partition, "_bucket")
    totals = b.groupBy(*partition, "_bucket").agg(
        *[_AGG[h](v).alias(f"_total{i}") for i, (v, h) in enumerate(zip(values, hows))]
    )
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition, "_bucket",
        *[zero(_AGG[h](f"_total{i}").over(earlier), h).alias(f"_offset{i}") for i, h in enumerate(hows)],
    )
    upper = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*partition, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = b.withColumns(
        {f"_local{i}": zero(_AGG[h](v).over(within), h) for i, (v, h) in enumerate(zip(values, hows))}
    )
    joined = local.join(offsets, [*partition, "_bucket"])
    return joined.withColumns(
        {o: _COMBINE[h](F.col(f"_offset{i}"), F.col(f"_local{i}")) for i, (o, h) in enumerate(zip(outs, hows))}
    ).drop("_bucket", *[f"_{k}{i}" for k in ("offset", "local") for i in range(len(values))])


def previous_values(df: DataFrame, order: str, bucket: Column, columns, partition=(), prefix: str = "prev_"
                    ) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: that column on the previous row along
    ``order`` within ``partition`` (NULL for the first row).

    The first row of each bucket takes the last row of the previous non-empty
    bucket from a small per-bucket summary, so no task holds a whole partition.
    """
    partition, columns = list(partition), list(columns)
    b = df.withColumn("_bucket", bucket).repartition(*partition, "_bucket")
    within = Window.partitionBy(*partition, "_bucket").orderBy(order)
    local = b.withColumns({f"_lag_{c}": F.lag(c).over(within) for c in columns}).withColumn(
        "_is_first", F.row_number().over(within) == 1)
    lasts = b.groupBy(*partition, "_bucket").agg(F.max_by(F.struct(*columns), order).alias("_last"))
    preceding = lasts.select(
        *partition, "_bucket",
        F.lag("_last").over(Window.partitionBy(*partition).orderBy("_bucket")).alias("_preceding"),
    )
    joined = local.join(preceding, [*partition, "_bucket"])
    return joined.withColumns(
        {f"{prefix}{c}": F.when(F.col("_is_first"), F.col(f"_preceding.{c}")).otherwise(F.col(f"_lag_{c}"))
         for c in columns}
    ).drop("_bucket", "_is_first", "_preceding", *[f"_lag_{c}" for c in columns])


def next_value(df: DataFrame, order: str, bucket: Column, out: str, partition=()) -> DataFrame:
    """Add ``out``: the next row's ``order`` value within ``partition`` (NULL for the last).

    Rows are numbered inside buckets along ``order``; the last row of a
    bucket takes the first value of the next non-empty bucket from a small
    per-bucket summary, so no task holds a whole partition.
    """
    partition = list(partition)
    b = df.withColumn("_bucket", bucket).repartition(*partition, "_bucket")
    within = Window.partitionBy(*partition, "_bucket").orderBy(order)
    local = b.withColumn("_next", F.lead(order).over(within))
    firsts = b.groupBy(*partition, "_bucket").agg(F.min(order).alias("_first"))
    following = firsts.select(
        *partition, "_bucket",
        F.lead("_first").over(Window.partitionBy(*partition).orderBy("_bucket")).alias("_following"),
    )
    joined = local.join(following, [*partition, "_bucket"])
    return joined.withColumn(out, F.coalesce("_next", "_following")).drop("_bucket", "_next", "_following")


def ranged(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with its range number ``part``: ranges follow ``order`` and hold about as many rows each.

    The rows are written once, so the numbers stay the same in all later steps.
    """
    return staged(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")


def counts_up_to(points: DataFrame, time: str, queries: DataFrame, query_time: str, query_id,
                 inclusive, weight: str | None = None, out: str = "count") -> DataFrame:
    """For each query row, the total weight of ``points`` at or before its
    ``query_time`` (where ``inclusive`` is true) or strictly before it.

    ``inclusive`` is a bool or a boolean Column over the query rows. Points
    and queries are merged into one timeline ordered by (time, kind) where a
    strict query sorts before points at the same instant and an inclusive one
    after them; a two-level running sum over ranges of equal size then reads each
    query's count off the timeline. No point is paired with any query, and a busy
    hour spreads over many ranges.
    """
    query_id = [query_id] if isinstance(query_id, str) else list(query_id)
    id_types = {c: queries.schema[c].dataType for c in query_id}
    incl = inclusive if isinstance(inclusive, Column) else F.lit(bool(inclusive))
    pts = points.select(
        F.unix_micros(time).alias("_t"), F.lit(1).alias("_kind"),
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"),
        F.monotonically_increasing_id().alias("_tie"),
        *[F.lit(None).cast(id_types[c]).alias(c) for c in query_id],
    )
    qs = queries.select(
        F.unix_micros(query_time).alias("_t"), F.when(incl, 2).otherwise(0).alias("_kind"),
        F.lit(0).cast("long").alias("_w"), F.lit(0).cast("long").alias("_tie"), *query_id,
    )
    line = ranged(pts.unionByName(qs), "_t", "_kind", "_tie", *query_id)
    summed = running_sum(line, "_w", ["_t", "_kind", "_tie"], F.col("part"), out)
    return summed.where(F.col("_kind") != 1).select(*query_id, out)
