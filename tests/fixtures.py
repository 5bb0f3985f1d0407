"""Small hand-made event logs. All ids and values are made up for the tests."""

import datetime as dt

from dwellkit.schemas import EVENT_LOG

N = None

# seq, timestamp, user_id, event, flyer_id, merchant_id; one user per case.
GOLDEN_ROWS = [
    (1, "2018-10-01T10:00:00Z", "basic", "flyer_open", "f1", "m1"),
    (2, "2018-10-01T10:30:00Z", "basic", "flyer_close", "f1", "m1"),
    (3, "2018-10-01T10:00:00Z", "gap", "flyer_open", "f1", "m1"),
    (4, "2018-10-01T10:10:00Z", "gap", "flyer_close", "f1", "m1"),
    (5, "2018-10-01T12:00:00Z", "gap", "flyer_open", "f1", "m1"),
    (6, "2018-10-01T12:30:00Z", "gap", "flyer_close", "f1", "m1"),
    (7, "2018-10-01T10:00:00Z", "opens", "flyer_open", "f1", "m1"),
    (8, "2018-10-01T11:00:00Z", "opens", "flyer_open", "f1", "m1"),
    (9, "2018-10-01T10:00:00Z", "single", "flyer_open", "f1", "m1"),
    (10, "2018-10-01T10:00:00Z", "pooled", "flyer_open", "f1", "m1"),
    (11, "2018-10-01T10:10:00Z", "pooled", "flyer_close", "f1", "m1"),
    (12, "2018-10-01T10:20:00Z", "pooled", "flyer_open", "f1", "m1"),
    (13, "2018-10-01T11:00:00Z", "pooled", "flyer_open", "f2", "m2"),
    (14, "2018-10-01T13:00:00Z", "pooled", "flyer_close", "f2", "m2"),
    (15, "2018-10-01T10:00:00-04:00", "offset", "flyer_open", "f1", "m1"),
    (16, "2018-10-01T14:15:00Z", "offset", "flyer_close", "f1", "m1"),
    (17, "2018-10-01T10:00:00Z", "half", "flyer_open", "f1", "m1"),
    (18, "2018-10-01T10:08:42Z", "half", "flyer_close", "f1", "m1"),
    (19, "2018-10-01T10:00:00Z", "clash", "flyer_open", "f1", "m1"),
    (20, "2018-10-01T10:30:00Z", "clash", "flyer_close", "f1", "m1"),
    (21, "2018-10-01T10:30:00Z", "clash", "flyer_open", "f2", "m2"),
    (22, "2018-10-01T12:30:00Z", "clash", "flyer_close", "f2", "m2"),
    (23, "2018-10-01T10:00:00-04:00", "tie", "flyer_open", "f1", "m1"),
    (24, "2018-10-01T14:00:00Z", "tie", "flyer_close", "f1", "m1"),
    (25, "2018-10-01T10:00:00Z", "nullflyer", "flyer_open", N, N),
    (26, "2018-10-01T10:45:00Z", "nullflyer", "flyer_close", "null", N),
    (27, "2018-10-01T11:00:00Z", "nullflyer", "flyer_close", "", ""),
    (28, N, "badts", "flyer_open", "f1", "m1"),
    (29, "2018-10-01T10:00:00Z", "badts", "flyer_close", "f1", "m1"),
    (30, "2018-10-01T10:00:00Z", "other", "shopping_list_open", "f1", "m1"),
    (31, "2018-10-01T10:05:00Z", "other", "FLYER_OPEN", "f1", "m1"),
    (32, "2018-10-01T10:10:00Z", "other", "flyer_close", "f1", "m1"),
    (33, "2018-10-01T10:00:00Z", "late", "flyer_open", "f1", "m1"),
    (34, "2018-10-01T12:00:00Z", "late", "flyer_close", "f1", "m1"),
    (35, "2018-10-01T10:00:00Z", "masked", "flyer_open", "f1", "m1"),
    (36, "2018-10-01T10:30:00Z", "masked", "flyer_close", "f1", "m1"),
    (37, "2018-10-01T11:00:00Z", "late", "flyer_open", "f1", "m1"),
    (38, "2018-10-01T10:30:00Z", "masked", "shopping_list_open", "", ""),
]

# Report over all golden rows; users without a pair are absent.
GOLDEN_REPORT = {
    "basic": 0.5,
    "gap": 0.83,
    "opens": 1.0,
    "pooled": 0.78,
    "offset": 0.25,
    "half": 0.15,
    "clash": 2.0,
    "tie": 0.0,
    "nullflyer": 0.75,
    "badts": None,
    "late": 1.0,
}

STAMP = dt.datetime(2018, 10, 2, tzinfo=dt.timezone.utc)


def log_frame(spark, rows, payload_id: int = 1, ingested_at=STAMP):
    """An event-log DataFrame from (seq, timestamp, user, event, flyer, merchant) tuples."""
    full = [(r[0], payload_id, ingested_at, *r[1:]) for r in rows]
    return spark.createDataFrame(full, EVENT_LOG)


def report_dict(df) -> dict:
    return {r[0]: r[1] for r in df.collect()}
