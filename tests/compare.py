"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["flyer_events", "event_payloads", "refresh_signals", "report_requests", "events"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duck(base_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_same(df, sql: str, base_dir: str):
    cols, want = duck_rows(sql, base_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
