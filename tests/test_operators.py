"""Distributed operators against brute force on made-up rows, one partition holding most of them."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dwellkit.operators.prefix import (
    counts_up_to,
    next_value,
    previous_values,
    running_aggregates,
    running_max,
    running_sum,
)

UTC = dt.timezone.utc


def _rows(seed=7, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        part = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        rows.append((part, i * 3 + rng.randint(0, 2), rng.choice([None, rng.randint(-5, 50)])))
    return rows


def test_running_sum_and_max(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "part string, o long, v long")
    bucket = F.floor(F.col("o") / 37)
    got_sum = {(r.part, r.o): r.s for r in running_sum(df, "v", ["o"], bucket, "s", ["part"]).collect()}
    got_max = {(r.part, r.o): r.m for r in running_max(df, "v", ["o"], bucket, "m", ["part"], inclusive=False).collect()}
    for part, o, _ in rows:
        earlier = [v for p, oo, v in rows if p == part and oo < o and v is not None]
        upto = earlier + [v for p, oo, v in rows if p == part and oo == o and v is not None]
        assert got_sum[(part, o)] == sum(upto)
        assert got_max[(part, o)] == (max(earlier) if earlier else None)


def test_next_value(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "part string, o long, v long")
    got = {(r.part, r.o): r.nxt for r in next_value(df, "o", F.floor(F.col("o") / 50), "nxt", ["part"]).collect()}
    for part, o, _ in rows:
        later = sorted(oo for p, oo, _ in rows if p == part and oo > o)
        assert got[(part, o)] == (later[0] if later else None)


def test_counts_up_to(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    points = [(base + dt.timedelta(seconds=s),) for s in (0, 0, 5, 10, 3600, 7200)]
    queries = [(i, base + dt.timedelta(seconds=s), incl) for i, (s, incl) in
               enumerate([(0, True), (0, False), (5, True), (6, False), (3600, True), (3599, True), (9000, False)])]
    pdf = spark.createDataFrame(points, "at timestamp")
    qdf = spark.createDataFrame(queries, "id int, q timestamp, incl boolean")
    got = {r.id: r.n for r in counts_up_to(pdf, "at", qdf, "q", "id", F.col("incl"), out="n").collect()}
    for i, q, incl in queries:
        assert got[i] == sum(1 for (p,) in points if (p <= q if incl else p < q)), i


def test_previous_values_and_running_min(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "part string, o long, v long")
    bucket = F.floor(F.col("o") / 41)
    prev = {(r.part, r.o): r.prev_v for r in previous_values(df, "o", bucket, ["v"], ["part"]).collect()}
    mins = running_aggregates(df, {"lo": ("min", "v"), "hi": ("max", "v"), "n": ("sum", "v")}, ["o"], bucket, ["part"])
    mins = {(r.part, r.o): (r.lo, r.hi, r.n) for r in mins.collect()}
    for part, o, _ in rows:
        earlier = sorted((oo, v) for p, oo, v in rows if p == part and oo < o)
        assert prev[(part, o)] == (earlier[-1][1] if earlier else None)
        upto = [v for p, oo, v in rows if p == part and oo <= o and v is not None]
        assert mins[(part, o)] == ((min(upto), max(upto), sum(upto)) if upto else (None, None, 0))
