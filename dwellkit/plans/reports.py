"""The per-user flyer report and the reports cut from the same pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellkit.functions import hours_half_up, utc_date
from dwellkit.operators.dwell import REPORT_VALUE, dwell_report, dwell_totals, pair_report
from dwellkit.operators.pairs import neighbour_pairs, rank_events
from dwellkit.operators.store import timed_flyer_events
from dwellkit.operators.topk import top_k_per_group
from dwellkit.schemas import REPORT
from dwellkit.sources import VersionedTable, read_table, work_root


def report_table(spark: SparkSession, name: str = "avg_time_on_flyer") -> VersionedTable:
    """The published report, kept as complete versions under the work root."""
    return VersionedTable(spark, f"{work_root(spark)}/published/{name}", REPORT)


def flyer_report(log: DataFrame) -> DataFrame:
    """Average time on flyer per user, in hours, over the whole log."""
    return dwell_report(timed_flyer_events(log, columns=()))


def avg_time_on_flyer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute the report from the whole event log and publish it as a new version.

    Returns the published version as readers see it.
    """
    table = report_table(spark)
    version = table.publish(flyer_report(read_table(spark, base_dir, "flyer_events")))
    return table.read(version)


def flyer_pairs_of(log: DataFrame, carry=()) -> DataFrame:
    """The pairs the report averages, with the ``carry`` columns of each pair's first event."""
    return neighbour_pairs(timed_flyer_events(log, columns=carry), carry=carry)


def flyer_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every neighbouring pair of flyer events per user and flyer, with its duration."""
    pairs = flyer_pairs_of(read_table(spark, base_dir, "flyer_events"))
    return pairs.select("start_key", "end_key", "user_id", "flyer_id", "start_time", "end_time", "duration")


def flyer_event_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number each user's events on each flyer in pairing order."""
    events = timed_flyer_events(read_table(spark, base_dir, "flyer_events"), columns=())
    return rank_events(events).select("key", "user_id", "flyer_id", "event", "event_time", "row_number")


def user_dwell_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: summed pair seconds, timed pairs and the unrounded mean in seconds."""
    totals = dwell_totals(timed_flyer_events(read_table(spark, base_dir, "flyer_events"), columns=()))
    return totals.select(
        "user_id", "total_duration", "num_sessions",
        F.try_divide(F.col("total_duration").cast("double"), F.col("num_sessions")).alias("avg_seconds"),
    )


def user_flyer_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and flyer: stored flyer events, timed pairs and their summed seconds."""
    events = timed_flyer_events(read_table(spark, base_dir, "flyer_events"), columns=())
    valid = F.count("t")
    return events.groupBy("user_id", "flyer_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.greatest(valid - 1, F.lit(0)).cast("long").alias("pairs"),
        F.when(valid > 1, F.max("t") - F.min("t")).cast("long").alias("span_seconds"),
    )


def flyer_dwell_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average time between neighbouring events per flyer, pooled over users."""
    pairs = flyer_pairs_of(read_table(spark, base_dir, "flyer_events"))
    return pair_report(pairs, ["flyer_id"], [F.count_distinct("user_id").alias("users")])


def merchant_dwell_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average time between neighbouring flyer events per merchant of the pair's first event."""
    pairs = flyer_pairs_of(read_table(spark, base_dir, "flyer_events"), ["merchant_id"])
    return pair_report(
        pairs, ["merchant_id"],
        [F.count_distinct("user_id").alias("users"), F.count_distinct("flyer_id").alias("flyers")],
    )


def merchant_user_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dwell report cut per merchant and user."""
    pairs = flyer_pairs_of(read_table(spark, base_dir, "flyer_events"), ["merchant_id"])
    return pair_report(pairs, ["merchant_id", "user_id"])


def merchant_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users with a timed pair per merchant, and the merchant's total hours."""
    pairs = flyer_pairs_of(read_table(spark, base_dir, "flyer_events"), ["merchant_id"]).where(F.col("duration").isNotNull())
    out = pairs.groupBy("merchant_id").agg(
        F.count_distinct("user_id").alias("users"), F.sum("duration").alias("_total")
    )
    return out.select("merchant_id", "users", hours_half_up("_total", F.lit(1)).alias("total_hours"))


def daily_user_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's mean pair duration per UTC day of the pair's start."""
    pairs = flyer_pairs_of(read_table(spark, base_dir, "flyer_events")).where(F.col("duration").isNotNull())
    out = pair_report(pairs.withColumn("day", utc_date("start_time")), ["user_id", "day"])
    return out.select("user_id", "day", "hours", "pairs")


def top_flyers_per_merchant(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per merchant, the ``k`` flyers with the most total seconds between neighbouring events."""
    pairs = flyer_pairs_of(read_table(spark, base_dir, "flyer_events"), ["merchant_id"]).where(F.col("duration").isNotNull())
    totals = pairs.groupBy("merchant_id", "flyer_id").agg(F.sum("duration").cast("long").alias("total_seconds"))
    order = [F.col("total_seconds").desc(), F.col("flyer_id").asc()]
    ranked = top_k_per_group(totals, ["merchant_id"], order, k, split_by=["flyer_id"])
    return ranked.select("merchant_id", "rank", "flyer_id", "total_seconds")


def top_users_by_dwell(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest average time on flyer.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task
    keeps its own top ``k`` and only those reach the final merge.
    """
    report = flyer_report(read_table(spark, base_dir, "flyer_events")).where(F.col(REPORT_VALUE).isNotNull())
    top = report.orderBy(F.col(REPORT_VALUE).desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col(REPORT_VALUE).desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", REPORT_VALUE)


def user_dwell_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per whole hour of their rounded report value; NULL values form their own bucket."""
    report = flyer_report(read_table(spark, base_dir, "flyer_events"))
    return report.groupBy(F.floor(REPORT_VALUE).cast("long").alias("bucket")).agg(F.count(F.lit(1)).alias("users"))


def pair_kind_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs by the event kinds at their two ends, with their share of dwell time.

    The report pairs neighbours whatever their kinds, so idle close-to-open
    gaps count as dwell time; this profile shows how much each kind of pair
    contributes.
    """
    events = timed_flyer_events(read_table(spark, base_dir, "flyer_events"), columns=("event",))
    pairs = neighbour_pairs(events, carry=("event",), end_carry=("event",))
    out = pairs.groupBy(F.col("event").alias("start_event"), "end_event").agg(
        F.count(F.lit(1)).alias("pairs"), F.count("duration").alias("timed_pairs"),
        F.sum("duration").alias("_total"),
    )
    return out.select(
        "start_event", "end_event", "pairs", "timed_pairs",
        hours_half_up("_total", F.lit(1)).alias("total_hours"),
        hours_half_up("_total", "timed_pairs").alias("mean_hours"),
    )
