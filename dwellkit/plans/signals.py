"""Change signals, refresh ticks and report reads.

The ingest side emits a signal after every write to the log; the refresh
side wakes every 10 seconds and recomputes only on ticks that received a
signal. Readers fetch the report with a filter list whose first value must
be the selector ``all``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.functions import tick_start
from dwellkit.operators.asof import as_of
from dwellkit.operators.prefix import counts_up_to, next_value, ranged, running_sum
from dwellkit.operators.timeline import report_user_counts
from dwellkit.sources import read_table

SECOND = 1
HOUR = 3600
TICK_MICROS = 10_000_000


def refresh_ticks(spark: SparkSession, base_dir: str, every_seconds: int = 10) -> DataFrame:
    """One row per tick that received a signal: the refresh runs a gated trigger performs."""
    signals = read_table(spark, base_dir, "refresh_signals")
    return signals.groupBy(tick_start("sent_at", every_seconds).alias("tick_start")).agg(
        F.count(F.lit(1)).alias("signals"), F.min("signal_id").alias("first_signal_id")
    )


def log_writes(log: DataFrame) -> DataFrame:
    """One row per write (ingest batch) with its store time."""
    return log.groupBy("payload_id").agg(F.min("ingested_at").alias("ingested_at"))


def unsignalled_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes that no signal followed within a second, and how many signals came within the hour.

    Four counts per write, read off one merged timeline of signals: signals
    strictly before ``ingested_at``, at or before it, at or before one second
    later and at or before one hour later.
    """
    writes = log_writes(read_table(spark, base_dir, "flyer_events"))
    signals = read_table(spark, base_dir, "refresh_signals").select("sent_at")
    probes = {"before": (0, False), "at": (0, True), "second": (SECOND, True), "hour": (HOUR, True)}
    queries = None
    for tag, (shift, incl) in probes.items():
        q = writes.select(
            "payload_id", F.lit(tag).alias("tag"), F.lit(incl).alias("incl"),
            (F.col("ingested_at") + F.make_interval(secs=F.lit(shift))).alias("q"),
        )
        queries = q if queries is None else queries.unionByName(q)
    counts = counts_up_to(signals, "sent_at", queries, "q", ["payload_id", "tag"], F.col("incl"), out="n")
    per_write = counts.groupBy("payload_id").pivot("tag", list(probes)).agg(F.first("n"))
    return writes.join(per_write, "payload_id").where(F.col("second") == F.col("before")).select(
        "payload_id", "ingested_at", (F.col("hour") - F.col("at")).alias("signals_before_next_hour")
    )


def serve_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer each report read: its selector, whether it is known, and the report's size then."""
    requests = read_table(spark, base_dir, "report_requests")
    selector = F.get(F.col("filter"), 0)
    answered = requests.select(
        "request_id", "requested_at", selector.alias("selector"),
        F.coalesce(selector == F.lit("all"), F.lit(False)).alias("known"),
    )
    sizes = report_user_counts(read_table(spark, base_dir, "flyer_events"),
                               answered.where("known").select("request_id", "requested_at"),
                               "requested_at", "request_id")
    return answered.join(sizes, "request_id", "left").select(
        "request_id", "requested_at", "selector", "known",
        F.when(F.col("known"), F.coalesce(F.col("users"), F.lit(0))).cast("long").alias("rows_returned"),
    )


def report_read_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How old the report was at each successful read, and which stored writes it lacked.

    Every tick with a signal publishes a report at its end, holding all writes stored before that.
    Writes are counted once, along their store times; a report and a read each look up how many there
    were by then, so a read costs the same however many writes it lacks.
    """
    log = read_table(spark, base_dir, "flyer_events").select("payload_id", F.unix_micros("ingested_at").alias("stored"))
    instants = ranged(log.distinct().groupBy("stored").agg(F.count("*").alias("writes")), "stored")
    instants = running_sum(instants, "writes", ["stored"], F.col("part"), "n")
    instants = next_value(instants.select("stored", "n", "part"), "stored", F.col("part"), "next")
    first = log.agg(F.min("stored")).first()[0]

    ends = read_table(spark, base_dir, "refresh_signals").select(
        (F.unix_micros(tick_start("sent_at")) + TICK_MICROS).alias("refreshed")
    ).distinct()
    held = as_of(ends, instants, "refreshed", "stored", ["n", "next"], inclusive=False).select(
        "refreshed", F.coalesce("n", F.lit(0)).alias("held"), F.when(F.col("n").isNull(), F.lit(first)).otherwise(F.col("next")).alias("oldest")
    )
    reads = read_table(spark, base_dir, "report_requests").where(F.get("filter", F.lit(0)) == "all").select(
        "request_id", "requested_at", F.unix_micros("requested_at").alias("at")
    )
    served = as_of(reads, held, "at", "refreshed", ["refreshed", "held", "oldest"])
    known = as_of(served, instants, "at", "stored", ["n"])
    missing = F.coalesce("n", F.lit(0)) - F.coalesce("held", F.lit(0))
    oldest = F.when(F.col("refreshed").isNull(), F.lit(first)).otherwise(F.col("oldest"))
    return known.select(
        "request_id", "requested_at", F.timestamp_micros("refreshed").alias("refreshed_at"),
        missing.alias("missing_writes"), F.when(missing > 0, F.timestamp_micros(oldest)).alias("oldest_missing"),
    )
