"""Shared DuckDB SQL fragments for the statements that test the jobs.

Each job with a plain-SQL statement of its result keeps that statement as a
constant beside its code; ``tests/`` run it in DuckDB over the same Parquet
tables and compare. The SQL restates the rules directly (window functions,
``QUALIFY``, self-joins) rather than the Spark plans' shortcuts, so the two
check each other.
"""

# A stated offset is read as such. A short name is its region's local time by DuckDB's own zone rules.
_STATED = "(Z|(UTC|GMT)?[+-][0-9]{2}:[0-9]{2}|UTC|GMT)"
_REGIONS = {"E": "America/New_York", "C": "America/Chicago", "M": "America/Denver", "P": "America/Los_Angeles"}
_LOCAL = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def event_time_sql(col: str) -> str:
    """DuckDB expression parsing event-time text ``col`` into TIMESTAMPTZ, else NULL.

    Of the zone names it knows the North American ones, the only ones that the tables hold.
    """
    offset = f"CASE WHEN right({col}, 1) IN ('Z', 'C', 'T') THEN '+00:00' ELSE right({col}, 6) END"
    regions = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _REGIONS.items())
    return (
        f"CASE WHEN regexp_full_match({col}, '{_LOCAL}{_STATED}') "
        f"THEN try_strptime(substr({col}, 1, 19) || {offset}, '%Y-%m-%dT%H:%M:%S%z') "
        f"WHEN regexp_full_match({col}, '{_LOCAL}[ECMP][SD]T') "
        f"THEN timezone(CASE substr({col}, 20, 1) {regions} END, try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S')) END"
    )


def hours_sql(total: str, n: str) -> str:
    """``total / n / 3600`` rounded half up to 2 decimals in exact integer arithmetic."""
    return f"CAST(({total} + 18 * {n}) // nullif(36 * {n}, 0) AS DOUBLE) / 100"


# Log rows with NULL texts filled and the store key; all writes.
KEYED_CTE = """keyed{s} AS (
  SELECT seq, payload_id, ingested_at,
         coalesce("timestamp", 'null') AS "timestamp", coalesce(user_id, 'null') AS user_id,
         coalesce(event, 'null') AS event, coalesce(flyer_id, 'null') AS flyer_id,
         coalesce(merchant_id, 'null') AS merchant_id,
         coalesce(user_id, 'null') || '_' || coalesce("timestamp", 'null') AS key
  FROM {source})"""

# The current store: latest write per key.
STORE_CTE = """store{s} AS (
  SELECT * FROM keyed{s} QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)"""

# Resolved flyer events with parsed time and epoch seconds.
def flyer_cte(suffix: str = "") -> str:
    return (
        f"flyer{suffix} AS (\n  SELECT key, user_id, flyer_id, event, merchant_id, et AS event_time, "
        "CAST(epoch(et) AS BIGINT) AS t\n  FROM (SELECT *, "
        + event_time_sql('"timestamp"')
        + f" AS et FROM store{suffix}) WHERE event IN ('flyer_open', 'flyer_close'))"
    )


# Neighbouring pairs per (user, flyer) by time (NULL first), ties by key.
PAIRS_CTE = """ordered{s} AS (
  SELECT *, lead(key) OVER w AS end_key, lead(event_time) OVER w AS end_time, lead(t) OVER w AS end_t
  FROM flyer{s} WINDOW w AS (PARTITION BY user_id, flyer_id ORDER BY t ASC NULLS FIRST, key ASC)),
pairs{s} AS (
  SELECT key AS start_key, end_key, user_id, flyer_id, merchant_id, event_time AS start_time, end_time,
         end_t - t AS duration
  FROM ordered{s} WHERE end_key IS NOT NULL)"""


def store_ctes(source: str = "flyer_events", suffix: str = "", with_: bool = True) -> str:
    """CTEs ``keyed`` and ``store`` over ``source``; names carry ``suffix``."""
    head = "WITH " if with_ else ""
    return head + KEYED_CTE.format(source=source, s=suffix) + ",\n" + STORE_CTE.format(s=suffix)


def flyer_ctes(source: str = "flyer_events", suffix: str = "", with_: bool = True) -> str:
    """``store_ctes`` plus ``flyer``: resolved flyer events with parsed time."""
    return store_ctes(source, suffix, with_) + ",\n" + flyer_cte(suffix)


def pair_ctes(source: str = "flyer_events", suffix: str = "", with_: bool = True) -> str:
    """``flyer_ctes`` plus ``pairs``: neighbouring pairs with durations."""
    return flyer_ctes(source, suffix, with_) + ",\n" + PAIRS_CTE.format(s=suffix)


def report_select(pairs: str = "pairs") -> str:
    """Per-user report over a pairs relation."""
    return (
        f"SELECT user_id, {hours_sql('CAST(sum(duration) AS BIGINT)', 'count(duration)')} "
        f"AS avg_time_on_flyer_per_user_hours FROM {pairs} GROUP BY user_id"
    )
