import datetime as dt

import pytest
from pyspark.sql import functions as F

from dwellkit.functions import (
    event_key,
    event_time,
    fill_null_text,
    fold_user_id,
    hours_half_up,
    is_flyer_event,
    is_well_formed_user_id,
    packed_text,
    tick_start,
    timestamp_shape,
    unpacked_text,
    utc_date,
)

UTC = dt.timezone.utc

PARSE_CASES = [
    ("2018-10-01T13:54:59-04:00", dt.datetime(2018, 10, 1, 17, 54, 59, tzinfo=UTC)),
    ("2018-10-01T13:54:59EDT", dt.datetime(2018, 10, 1, 17, 54, 59, tzinfo=UTC)),
    # A short name is its region: -05:00 before the clocks change on 8 March, -04:00 after.
    ("2026-03-01T10:00:00EDT", dt.datetime(2026, 3, 1, 15, 0, 0, tzinfo=UTC)),
    ("2026-03-01T10:00:00EST", dt.datetime(2026, 3, 1, 15, 0, 0, tzinfo=UTC)),
    ("2026-04-01T10:00:00EST", dt.datetime(2026, 4, 1, 14, 0, 0, tzinfo=UTC)),
    ("2026-07-01T10:00:00CST", dt.datetime(2026, 7, 1, 15, 0, 0, tzinfo=UTC)),
    ("2026-07-01T10:00:00MST", dt.datetime(2026, 7, 1, 16, 0, 0, tzinfo=UTC)),
    ("2026-01-01T10:00:00PDT", dt.datetime(2026, 1, 1, 18, 0, 0, tzinfo=UTC)),
    ("2026-01-01T10:00:00CET", dt.datetime(2026, 1, 1, 9, 0, 0, tzinfo=UTC)),
    ("2026-07-01T10:00:00CET", dt.datetime(2026, 7, 1, 8, 0, 0, tzinfo=UTC)),
    ("2026-07-01T10:00:00America/New_York", dt.datetime(2026, 7, 1, 14, 0, 0, tzinfo=UTC)),
    ("2026-01-01T10:00:00Asia/Kolkata", dt.datetime(2026, 1, 1, 4, 30, 0, tzinfo=UTC)),
    ("2026-01-01T10:00:00UTC+02:00", dt.datetime(2026, 1, 1, 8, 0, 0, tzinfo=UTC)),
    ("2026-01-01T10:00:00GMT-05:30", dt.datetime(2026, 1, 1, 15, 30, 0, tzinfo=UTC)),
    # Skipped by the change on 8 March: an hour later, 03:30 at -04:00.
    ("2026-03-08T02:30:00EST", dt.datetime(2026, 3, 8, 7, 30, 0, tzinfo=UTC)),
    ("2026-03-08T02:30:00America/New_York", dt.datetime(2026, 3, 8, 7, 30, 0, tzinfo=UTC)),
    # Occurs twice on 1 November: the first time is at -04:00.
    ("2026-11-01T01:30:00EST", dt.datetime(2026, 11, 1, 5, 30, 0, tzinfo=UTC)),
    ("2026-11-01T01:30:00America/New_York", dt.datetime(2026, 11, 1, 5, 30, 0, tzinfo=UTC)),
    ("2026-01-01T10:00:00edt", None),
    ("2026-01-01T10:00:00utc", None),
    ("2026-01-01T10:00:00america/new_york", None),
    ("2026-01-01T10:00:00AMERICA/NEW_YORK", None),
    ("2026-01-01T10:00:00UTC+2", None),
    ("2026-01-01T10:00:00+18:30", None),
    ("2026-01-01T10:00:00EDT ", None),
    ("2026-01-01T10:00:00 America/New_York", None),
    ("2026-01-01T10:00:00America/New_York ", None),
    ("2026-02-30T10:00:00EST", None),
    ("2026-02-30T10:00:00America/New_York", None),
    ("2018-10-01T13:54:59Z", dt.datetime(2018, 10, 1, 13, 54, 59, tzinfo=UTC)),
    ("2018-10-01T13:54:59UTC", dt.datetime(2018, 10, 1, 13, 54, 59, tzinfo=UTC)),
    ("2018-10-01T13:54:59+00:00", dt.datetime(2018, 10, 1, 13, 54, 59, tzinfo=UTC)),
    ("2018-10-01T13:54:59+05:30", dt.datetime(2018, 10, 1, 8, 24, 59, tzinfo=UTC)),
    ("2018-10-01T13:54:59-0400", None),
    ("2018-10-01T13:54:59", None),
    ("2018-10-01T13:54:59.123Z", None),
    ("2018-10-01 13:54:59Z", None),
    ("2018-02-30T00:00:00Z", None),
    ("2018-10-01T24:00:00Z", None),
    (" 2018-10-01T13:54:59Z", None),
    ("2018-10-01T13:54:59Z ", None),
    ("2018-10-01T13:54:59Z\n", None),
    ("2018-10-01T13:54:59XYZ", None),
    ("1772323492394", None),
    ("null", None),
    ("", None),
    (None, None),
]


def test_event_time_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PARSE_CASES)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", event_time("t").alias("p")).collect()}
    for i, (text, want) in enumerate(PARSE_CASES):
        have = None if got[i] is None else got[i].replace(tzinfo=UTC)
        assert have == want, (text, have, want)


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-01T10:00:00+05:30",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        secs = df.select(F.unix_seconds(event_time("t"))).first()[0]
        day = df.select(utc_date(event_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert secs == int(dt.datetime(2026, 3, 1, 4, 30, tzinfo=UTC).timestamp())
    assert day == dt.date(2026, 3, 1)


@pytest.mark.parametrize(
    "total,n,want",
    [(522, 1, 0.15), (1800, 1, 0.5), (9000, 3, 0.83), (8400, 3, 0.78), (0, 1, 0.0), (17, 0, None),
     (10851, 300, 0.01), (54, 1, 0.02), (53, 1, 0.01), (64799, 1, 18.0), (64800 - 19, 1, 17.99)],
)
def test_hours_half_up(spark, total, n, want):
    got = spark.range(1).select(hours_half_up(F.lit(total), F.lit(n))).first()[0]
    assert got == want


def test_hours_half_up_matches_exact_decimal(spark):
    from decimal import ROUND_HALF_UP, Decimal

    cases = [(t, n) for n in (1, 2, 3, 7, 36, 100) for t in range(0, 40000, 37)]
    df = spark.createDataFrame(cases, "t long, n long")
    got = {(r.t, r.n): r.h for r in df.select("t", "n", hours_half_up("t", "n").alias("h")).collect()}
    for t, n in cases:
        want = float((Decimal(t) / Decimal(n) / Decimal(3600)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert got[(t, n)] == want, (t, n)


def test_text_helpers(spark):
    rows = [("u", "2018-10-01T10:00:00Z", "flyer_open"), (None, None, "FLYER_OPEN"), ("a_b", "c", None)]
    df = spark.createDataFrame(rows, "user_id string, timestamp string, event string")
    out = df.select(
        event_key(fill_null_text("user_id"), fill_null_text("timestamp")).alias("k"),
        is_flyer_event("event").alias("f"),
        timestamp_shape("timestamp").alias("s"),
    ).collect()
    assert [r.k for r in out] == ["u_2018-10-01T10:00:00Z", "null_null", "a_b_c"]
    assert [r.f for r in out] == [True, False, False]
    assert [r.s for r in out] == ["9999-99-99T99:99:99Z", None, "c"]


def test_user_id_checks(spark):
    good = "ab" * 32
    ids = [good, good.upper(), good + " ", " " + good, good[:-1] + "\n", "", "null", good + "é", None]
    df = spark.createDataFrame([(i,) for i in ids], "u string")
    out = df.select(is_well_formed_user_id("u").alias("ok"), fold_user_id("u").alias("f")).collect()
    assert [r.ok for r in out] == [True] + [False] * 8
    assert [r.f for r in out][:4] == [good] * 4


def test_tick_start(spark):
    ts = dt.datetime(2026, 3, 1, 0, 0, 19, 999999, tzinfo=UTC)
    got = spark.createDataFrame([(ts,)], "t timestamp").select(tick_start("t")).first()[0]
    assert got.replace(tzinfo=UTC) == dt.datetime(2026, 3, 1, 0, 0, 10, tzinfo=UTC)


def test_folded_user_ids(spark):
    cases = [
        ("\u00a0\u2003ABC\u3000\n", "abc"), ("Stra\u00dfe", "strasse"), ("STRASSE", "strasse"), ("\u00c9t\u00c9", "\u00e9t\u00e9"),
        ("\u200bA\u200b", "\u200ba\u200b"), ("\u0394\u039f\u03a3", "\u03b4\u03bf\u03c3"), ("\u03b4\u03bf\u03c2", "\u03b4\u03bf\u03c3"),
        ("\u0131I", "\u0131i"), ("\uab70", "\u13a0"), ("a  B", "a  b"), ("", ""), (None, None),
    ]
    df = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(cases)], "i int, u string")
    got = [r.f for r in df.select("i", fold_user_id("u").alias("f")).orderBy("i").collect()]
    assert got == [want for _, want in cases]
    assert all(want is None or want == u.strip("\u00a0\u2003\u3000\n").casefold() for u, want in cases)


def test_packed_texts_come_back_and_stay_different(spark):
    """Ids made up for the test: full, short, upper-case and too long ones, also with letters beyond ASCII."""
    digits = "0123456789abcdef" * 4
    texts = ["", digits, digits + "_2026é", digits[:63], digits[:63] + "F", digits.upper(), "é" + digits, "\x01" + digits, digits * 2, None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", packed_text("text").alias("packed"))
    got = rows.select("text", "packed", unpacked_text("packed").alias("again")).collect()
    assert all(r.text == r.again for r in got if r.text is not None)
    assert len({bytes(r.packed) for r in got if r.packed is not None}) == len(texts) - 1
    assert len(got[1].packed) == 33
