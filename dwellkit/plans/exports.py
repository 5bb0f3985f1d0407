"""Report exports and approximate audience reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.functions import utc_date
from dwellkit.operators.dwell import REPORT_VALUE
from dwellkit.operators.store import current_store, flyer_store, with_event_time
from dwellkit.plans.reports import flyer_pairs_of, flyer_report
from dwellkit.sources import read_table
from dwellkit.sources.versioned import new_run_dir

# HLL sketch size (log2 of buckets): 2^14 buckets keep the relative standard
# error near 0.8%, and small sets stay exact in the sketch's list mode.
HLL_LG_K = 14


def _sketch_input(user_id: str):
    """The sketch skips empty strings, so every user id gets a one-character prefix."""
    return F.concat(F.lit("u"), F.col(user_id))


# Rank accuracy of percentile_approx: error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10_000


def report_json(report: DataFrame) -> DataFrame:
    """One JSON object per report row, NULL means written as JSON null."""
    obj = F.to_json(F.struct("user_id", REPORT_VALUE), {"ignoreNullFields": "false"})
    return report.select("user_id", obj.alias("json"))


def report_export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the report as JSON lines to a new folder and return the objects written."""
    out = new_run_dir(spark, "report-json")
    report_json(flyer_report(read_table(spark, base_dir, "flyer_events"))).select("json").write.text(out)
    written = spark.read.text(out)
    return written.select(F.get_json_object("value", "$.user_id").alias("user_id"), F.col("value").alias("json"))


def approx_users_per_flyer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users with an open or close on each flyer.

    Each task folds its rows into a fixed-size HLL sketch per flyer, so the
    shuffle moves one small sketch per flyer and task whatever the audience.
    """
    store = flyer_store(current_store(read_table(spark, base_dir, "flyer_events").select(
        "seq", "timestamp", "user_id", "event", "flyer_id")))
    return store.groupBy("flyer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input("user_id"), HLL_LG_K)).alias("users")
    )


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per UTC day of event time, any event kind."""
    store = with_event_time(current_store(read_table(spark, base_dir, "flyer_events").select(
        "seq", "timestamp", "user_id")))
    return store.where(F.col("event_time").isNotNull()).groupBy(utc_date("event_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input("user_id"), HLL_LG_K)).alias("users")
    )


def approx_pair_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flyer: exact pair count and approximate median and 90th percentile duration."""
    pairs = flyer_pairs_of(read_table(spark, base_dir, "flyer_events")).where(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9], QUANTILE_ACCURACY)
    out = pairs.groupBy("flyer_id").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
    return out.select("flyer_id", "pairs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
