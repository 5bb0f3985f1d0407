"""Audits and profiles of the event log and the keyed store.

They explain the report: which writes won a key, which flyer events a later
write hid, which time texts and event spellings the report cannot use, and
which user ids are malformed or only differ by case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.functions import (
    event_time,
    fold_user_id,
    is_flyer_event,
    is_well_formed_user_id,
    timestamp_shape,
    utc_date,
)
from dwellkit.operators.dwell import group_spans
from dwellkit.operators.store import (
    current_store,
    keyed_writes,
    latest_per_key,
    prefilter_flyer_events,
    timed_flyer_events,
    with_event_time,
)
from dwellkit.operators.topk import top_k_per_group
from dwellkit.plans.reports import flyer_report
from dwellkit.schemas import EVENT_FIELDS, EVENT_LOG
from dwellkit.sources import VersionedTable, read_table, work_root

STORE_COLUMNS = ["key", "seq", "payload_id", "ingested_at", *EVENT_FIELDS]


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flyer_events")


def current_event_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed store: the latest write of each event key, NULL texts shown as 'null'."""
    return current_store(_log(spark, base_dir)).select(*STORE_COLUMNS)


def distinct_writes(log: DataFrame, columns) -> DataFrame:
    """One row per ``seq``: exactly repeated rows collapse map-side before any shuffle."""
    cols = [c for c in columns if c != "seq"]
    return log.groupBy("seq").agg(*[F.first(c).alias(c) for c in cols])


def parse_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct event-time text, the instant it denotes (or NULL) and its row count."""
    texts = _log(spark, base_dir).where(F.col("timestamp").isNotNull()).groupBy("timestamp").count()
    return texts.select("timestamp", event_time("timestamp").alias("event_time"), F.col("count").alias("rows"))


def timestamp_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts per shape of event-time text and whether the report can parse it."""
    log = _log(spark, base_dir).select("timestamp")
    parsed = event_time("timestamp").isNotNull()
    return log.groupBy(timestamp_shape("timestamp").alias("shape"), parsed.alias("parsed")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def key_collision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys written more than once: how many writes, which won and what the losers held."""
    writes = keyed_writes(_log(spark, base_dir)).groupBy("key", "seq").agg(
        F.first("event").alias("event"), F.first("flyer_id").alias("flyer_id"),
        F.first("merchant_id").alias("merchant_id"),
    )
    per_key = writes.groupBy("key").agg(
        F.count(F.lit(1)).alias("writes"),
        F.max(F.struct("seq", "event")).alias("_win"),
        F.sum(is_flyer_event("event").cast("long")).alias("_flyer_writes"),
        F.count_distinct(F.struct("event", "flyer_id", "merchant_id")).alias("_variants"),
    )
    return per_key.where(F.col("writes") > 1).select(
        "key", "writes",
        F.col("_win.seq").alias("winner_seq"),
        F.col("_win.event").alias("winner_event"),
        (F.col("_flyer_writes") - is_flyer_event("_win.event").cast("long")).alias("lost_flyer_events"),
        (F.col("_variants") > 1).alias("changed"),
    )


def masked_flyer_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flyer events hidden because a later write of another kind took their key.

    The winner of each key comes from a partially-combined aggregation and
    is joined back to the key's flyer writes; adaptive execution splits a
    key with very many writes across tasks on the join.
    """
    keyed = keyed_writes(_log(spark, base_dir))
    winners = keyed.groupBy("key").agg(
        F.max("seq").alias("winner_seq"), F.max_by("event", "seq").alias("winner_event")
    ).where(~is_flyer_event("winner_event"))
    flyer_writes = keyed.where(is_flyer_event("event")).groupBy("key", "seq").agg(
        F.first("event").alias("event"), F.first("flyer_id").alias("flyer_id")
    )
    return flyer_writes.join(winners, "key").where(F.col("seq") != F.col("winner_seq")).select(
        "seq", "key", "event", "flyer_id", "winner_seq", "winner_event"
    )


def replayed_writes_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest batches whose rows were stored more than once by retried writes."""
    copies = _log(spark, base_dir).groupBy("payload_id", "seq").agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = copies.groupBy("payload_id").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").alias("max_copies"),
    )
    return per_batch.where(F.col("rows") > F.col("distinct_rows")).select(
        "payload_id", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_rows"),
        "max_copies",
    )


def event_vocabulary_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store rows per exact event text and whether the report counts that text."""
    store = current_store(_log(spark, base_dir).select("seq", "timestamp", "user_id", "event"))
    return store.groupBy("event").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
    ).withColumn("counted", is_flyer_event("event"))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ingest day: rows, rows with unknown time, rows late by over an hour or a day, rows ahead."""
    # Times are numbers, unlike their texts, so copies collapse in a hash table without a sort.
    timed = with_event_time(_log(spark, base_dir)).select("seq", "ingested_at", "event_time")
    writes = distinct_writes(timed, ["ingested_at", "event_time"])
    lag = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    hour = 3_600_000_000
    return writes.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("unparsed"),
        F.count(F.when(lag > hour, 1)).alias("late_hour"),
        F.count(F.when(lag > 24 * hour, 1)).alias("late_day"),
        F.count(F.when(lag < 0, 1)).alias("ahead"),
    )


def user_id_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """User ids in the store that are not 64 lower-case hex characters."""
    store = current_store(_log(spark, base_dir).select("seq", "timestamp", "user_id"))
    bad = store.where(~is_well_formed_user_id("user_id"))
    return bad.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "chars", F.char_length("user_id").cast("int")
    )


def same_instant_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store rows of one user under different keys that denote the same instant."""
    store = with_event_time(current_store(_log(spark, base_dir).select(
        "seq", "timestamp", "user_id", "event", "flyer_id")))
    return (
        store.where(F.col("event_time").isNotNull())
        .groupBy("user_id", "event_time")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.sum(is_flyer_event("event").cast("long")).alias("flyer_events"),
            F.count_distinct("flyer_id").alias("flyers"),
        )
        .where(F.col("keys") > 1)
    )


def user_id_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """User ids that differ only by case or surrounding white space."""
    log = _log(spark, base_dir)
    per_user = current_store(log.select("seq", "timestamp", "user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    in_report = flyer_report(log).select("user_id", F.lit(1).alias("_reported"))
    users = per_user.join(in_report, "user_id", "left")
    return (
        users.groupBy(fold_user_id("user_id").alias("folded"))
        .agg(
            F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"),
            F.count("_reported").alias("report_users"),
        )
        .where(F.col("variants") > 1)
    )


def flyer_merchant_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flyers whose stored events name more than one merchant."""
    store = current_store(_log(spark, base_dir).select("seq", "timestamp", "user_id", "flyer_id", "merchant_id"))
    named = store.where(~F.col("merchant_id").isin("null", ""))
    per_pair = named.groupBy("flyer_id", "merchant_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_flyer = per_pair.groupBy("flyer_id").agg(
        F.count(F.lit(1)).alias("merchants"),
        F.sum("_rows").alias("_total"),
        F.min(F.struct((-F.col("_rows")).alias("neg_rows"), F.col("merchant_id"))).alias("_top"),
    )
    return per_flyer.where(F.col("merchants") > 1).select(
        "flyer_id", "merchants", F.col("_top.merchant_id").alias("top_merchant"),
        (-F.col("_top.neg_rows") / F.col("_total")).alias("top_share"),
    )


def absent_and_null_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with stored flyer events but no number in the report, and why."""
    events = timed_flyer_events(_log(spark, base_dir), columns=())
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("flyer_events"))
    spans = group_spans(events).groupBy("user_id").agg(F.sum("timed").alias("_timed"))
    joined = per_user.join(spans, "user_id", "left")
    reason = F.when(F.col("_timed").isNull(), "no_pair").when(F.col("_timed") == 0, "no_timed_pair")
    return joined.select("user_id", reason.alias("reason"), "flyer_events").where(F.col("reason").isNotNull())


def daily_flyer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily opens, closes and distinct users per flyer from the current store."""
    events = timed_flyer_events(_log(spark, base_dir), columns=()).where(F.col("event_time").isNotNull())
    return events.groupBy(utc_date("event_time").alias("day"), "flyer_id").agg(
        F.count(F.when(F.col("event") == "flyer_open", 1)).alias("opens"),
        F.count(F.when(F.col("event") == "flyer_close", 1)).alias("closes"),
        F.count_distinct("user_id").alias("users"),
    )


def batch_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Each ingest batch's size and its first ``n`` rows by seq, as stored.

    Rows are counted and ranked by their numbers alone, so their texts are shuffled only once.
    """
    log = _log(spark, base_dir)
    writes = log.select("payload_id", "seq").distinct()
    sizes = writes.groupBy("payload_id").agg(F.count(F.lit(1)).alias("batch_size"))
    first = top_k_per_group(writes, ["payload_id"], ["seq"], n).join(sizes, "payload_id")
    rows = log.select("payload_id", "seq", *EVENT_FIELDS).repartition("payload_id", "seq")
    return rows.join(first, ["payload_id", "seq"]).dropDuplicates(["payload_id", "seq"]).select(
        "payload_id", "batch_size", "rank", "seq", *EVENT_FIELDS
    )


def compact_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the log as its current store, one row per key, values as stored.

    The compacted log is published as a new complete version; readers switch
    to it only once the write has committed.
    """
    log = _log(spark, base_dir)
    keyed = log.withColumn("_key", F.concat(
        F.coalesce("user_id", F.lit("null")), F.lit("_"), F.coalesce("timestamp", F.lit("null"))))
    compacted = latest_per_key(keyed, key="_key", carry=[f.name for f in EVENT_LOG.fields])
    table = VersionedTable(spark, f"{work_root(spark)}/published/compacted_event_log", EVENT_LOG)
    version = table.publish(compacted)
    return table.read(version)


def prefiltered_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report when non-flyer events are dropped before they reach the store."""
    return flyer_report(prefilter_flyer_events(_log(spark, base_dir)))

