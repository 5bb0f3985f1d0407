"""Declared schemas and fixed vocabulary of the event data.

Every read passes one of these schemas, so an empty folder still yields a
typed DataFrame and a stray file cannot change column types.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The five text fields a client sends for each event.
EVENT_FIELDS = ["timestamp", "user_id", "event", "flyer_id", "merchant_id"]

# Event kinds that count towards dwell time, compared exactly.
FLYER_EVENTS = ["flyer_open", "flyer_close"]

# Text stored in place of a missing value before keying.
NULL_TEXT = "null"

# One client event as it appears inside a request body.
EVENT = StructType([StructField(c, StringType(), True) for c in EVENT_FIELDS])

# The append-only event log: one row per stored write.
EVENT_LOG = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("payload_id", LongType(), True),
        StructField("ingested_at", TimestampType(), True),
    ]
    + [StructField(c, StringType(), True) for c in EVENT_FIELDS]
)

# Raw request bodies waiting to be ingested.
EVENT_PAYLOADS = StructType(
    [
        StructField("payload_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)

# Change announcements emitted after each write to the log.
REFRESH_SIGNALS = StructType(
    [
        StructField("signal_id", LongType(), True),
        StructField("sent_at", TimestampType(), True),
        StructField("token", StringType(), True),
    ]
)

# Reads of the published report.
REPORT_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("requested_at", TimestampType(), True),
        StructField("filter", ArrayType(StringType(), True), True),
    ]
)

# The generic shared event table that an adapter maps onto flyer events.
SHARED_EVENTS = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("ts", TimestampNTZType(), True),
        StructField("user_id", LongType(), True),
        StructField("event_type", StringType(), True),
        StructField("value", DoubleType(), True),
        StructField("props", StringType(), True),
    ]
)

# The published per-user report; readers take columns by position.
REPORT = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("avg_time_on_flyer_per_user_hours", DoubleType(), True),
    ]
)

# Rows produced by payload ingest, ready to append to the log.
INGESTED = StructType(
    [
        StructField("payload_id", LongType(), True),
        StructField("pos", IntegerType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("seq", LongType(), True),
        StructField("key", StringType(), True),
    ]
    + [StructField(c, StringType(), True) for c in EVENT_FIELDS]
)

TABLE_SCHEMAS = {
    "flyer_events": EVENT_LOG,
    "event_payloads": EVENT_PAYLOADS,
    "refresh_signals": REFRESH_SIGNALS,
    "report_requests": REPORT_REQUESTS,
}

__all__ = [
    "EVENT",
    "EVENT_FIELDS",
    "EVENT_LOG",
    "EVENT_PAYLOADS",
    "FLYER_EVENTS",
    "INGESTED",
    "NULL_TEXT",
    "REFRESH_SIGNALS",
    "REPORT",
    "REPORT_REQUESTS",
    "SHARED_EVENTS",
    "TABLE_SCHEMAS",
]
