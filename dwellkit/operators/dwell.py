"""Dwell time: the average time between a user's neighbouring flyer events.

Per (user, flyer) the resolved flyer events are ordered by event time, NULL
first, and every event forms a pair with the next one, whatever their kinds.
A pair's duration is the whole seconds between its two times, NULL when a
time is unknown. A user's value pools all of their timed pairs.

The pair durations of one group telescope: with NULL times sorted first, the
timed pairs are the neighbours among the known times, so their count is
``count(t) - 1`` and their sum is ``max(t) - min(t)``. The per-user report
therefore needs two hash aggregations and no window or self-join; both
aggregations combine partially before their shuffle, so a hot user or flyer
costs one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.functions import hours_half_up

REPORT_VALUE = "avg_time_on_flyer_per_user_hours"


def group_spans(events: DataFrame, by=("user_id", "flyer_id"), t: str = "t") -> DataFrame:
    """Per pairing group: ``events`` rows, ``timed`` pairs and their ``span`` seconds.

    Only groups with at least two events (at least one pair) are kept.
    """
    valid = F.count(t)
    return (
        events.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("events"), valid.alias("valid"), (F.max(t) - F.min(t)).alias("span"))
        .where(F.col("events") > 1)
        .select(
            *by,
            "events",
            F.greatest(F.col("valid") - 1, F.lit(0)).alias("timed"),
            F.when(F.col("valid") > 1, F.col("span")).alias("span"),
        )
    )


def dwell_totals(events: DataFrame, by=("user_id",), pair_group=("user_id", "flyer_id"), t: str = "t") -> DataFrame:
    """Per ``by``: ``total_duration`` (NULL if no timed pair) and ``num_sessions``.

    ``by`` must be a subset of ``pair_group``. One row per ``by`` value that
    has at least one pair, timed or not.
    """
    spans = group_spans(events, pair_group, t)
    n = F.sum("timed")
    return spans.groupBy(*by).agg(
        F.when(n > 0, F.sum("span")).cast("long").alias("total_duration"),
        n.cast("long").alias("num_sessions"),
    )


def dwell_report(events: DataFrame, t: str = "t") -> DataFrame:
    """The per-user report: user_id, avg_time_on_flyer_per_user_hours.

    ``events`` are resolved flyer events with user_id, flyer_id and epoch
    seconds ``t``. Users without any pair are absent; users whose pairs all
    lack a time get NULL.
    """
    totals = dwell_totals(events, t=t)
    return totals.select("user_id", hours_half_up("total_duration", "num_sessions").alias(REPORT_VALUE))


def pair_report(pairs: DataFrame, by, extra=None) -> DataFrame:
    """Pooled mean of pair durations per ``by``, from explicit pair rows.

    Output: ``by``, ``hours`` (NULL when no timed pair), ``pairs`` (count of
    non-NULL durations) and any ``extra`` aggregate columns.
    """
    n = F.count("duration")
    aggs = [F.sum("duration").alias("_total"), n.alias("pairs"), *(extra or [])]
    out = pairs.groupBy(*by).agg(*aggs)
    names = [a for a in out.columns if a not in (*by, "_total", "pairs")]
    return out.select(*by, hours_half_up("_total", "pairs").alias("hours"), "pairs", *names)
