"""DuckDB statements of the audit and profile jobs in dwellkit.plans.audits."""

from dwellkit.plans.sql_common import (
    KEYED_CTE,
    event_time_sql,
    flyer_ctes,
    pair_ctes,
    report_select,
    store_ctes,
)

_FLYER = "event IN ('flyer_open', 'flyer_close')"

CURRENT_EVENT_STORE_SQL = store_ctes() + """
SELECT key, seq, payload_id, ingested_at, "timestamp", user_id, event, flyer_id, merchant_id FROM store"""

PARSE_EVENT_TIMES_SQL = f"""
SELECT "timestamp", {event_time_sql('"timestamp"')} AS event_time, count(*) AS rows
FROM flyer_events WHERE "timestamp" IS NOT NULL GROUP BY "timestamp\""""

TIMESTAMP_FORMAT_PROFILE_SQL = f"""
SELECT regexp_replace("timestamp", '[0-9]', '9', 'g') AS shape,
       coalesce({event_time_sql('"timestamp"')} IS NOT NULL, false) AS parsed, count(*) AS rows
FROM flyer_events GROUP BY 1, 2"""

KEY_COLLISION_AUDIT_SQL = "WITH " + KEYED_CTE.format(source="flyer_events", s="") + f""",
writes AS (SELECT DISTINCT key, seq, event, flyer_id, merchant_id FROM keyed),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS r FROM writes),
win AS (SELECT key, seq AS winner_seq, event AS winner_event, flyer_id AS wf, merchant_id AS wm
        FROM ranked WHERE r = 1)
SELECT w.key, count(*) AS writes, any_value(winner_seq) AS winner_seq, any_value(winner_event) AS winner_event,
       count(*) FILTER (WHERE r > 1 AND {_FLYER}) AS lost_flyer_events,
       bool_or(r > 1 AND (event <> winner_event OR flyer_id <> wf OR merchant_id <> wm)) AS changed
FROM ranked w JOIN win USING (key) GROUP BY w.key HAVING count(*) > 1"""

MASKED_FLYER_EVENTS_SQL = "WITH " + KEYED_CTE.format(source="flyer_events", s="") + f""",
writes AS (SELECT DISTINCT key, seq, event, flyer_id FROM keyed),
win AS (SELECT key, seq AS winner_seq, event AS winner_event FROM writes
        QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT seq, key, event, flyer_id, winner_seq, winner_event
FROM writes JOIN win USING (key)
WHERE {_FLYER} AND seq <> winner_seq AND winner_event NOT IN ('flyer_open', 'flyer_close')"""

REPLAYED_WRITES_AUDIT_SQL = """
WITH c AS (SELECT payload_id, seq, count(*) AS n FROM flyer_events GROUP BY 1, 2)
SELECT payload_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows, max(n) AS max_copies
FROM c GROUP BY payload_id HAVING sum(n) > count(*)"""

EVENT_VOCABULARY_PROFILE_SQL = store_ctes() + f"""
SELECT event, count(*) AS rows, count(DISTINCT user_id) AS users, {_FLYER} AS counted
FROM store GROUP BY event"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH w AS (SELECT DISTINCT seq, ingested_at, "timestamp" FROM flyer_events),
t AS (SELECT ingested_at, {event_time_sql('"timestamp"')} AS et FROM w)
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE et IS NULL) AS unparsed,
       count(*) FILTER (WHERE ingested_at - et > INTERVAL 1 HOUR) AS late_hour,
       count(*) FILTER (WHERE ingested_at - et > INTERVAL 24 HOUR) AS late_day,
       count(*) FILTER (WHERE et > ingested_at) AS ahead
FROM t GROUP BY 1"""

USER_ID_ANOMALIES_SQL = store_ctes() + """
SELECT user_id, count(*) AS rows, CAST(length(user_id) AS INTEGER) AS chars
FROM store WHERE NOT regexp_full_match(user_id, '[0-9a-f]{64}') GROUP BY user_id"""

SAME_INSTANT_KEYS_SQL = store_ctes() + f""",
t AS (SELECT user_id, event, flyer_id, {event_time_sql('"timestamp"')} AS event_time FROM store)
SELECT user_id, event_time, count(*) AS keys, count(*) FILTER (WHERE {_FLYER}) AS flyer_events,
       count(DISTINCT flyer_id) AS flyers
FROM t WHERE event_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

USER_ID_VARIANT_GROUPS_SQL = pair_ctes() + """,
report AS (""" + report_select() + """),
users AS (SELECT user_id, count(*) AS rows FROM store GROUP BY user_id)
SELECT lower(regexp_replace(u.user_id, '^\\s+|\\s+$', '', 'g')) AS folded, count(*) AS variants,
       CAST(sum(rows) AS BIGINT) AS rows, count(r.user_id) AS report_users
FROM users u LEFT JOIN report r USING (user_id) GROUP BY 1 HAVING count(*) > 1"""

FLYER_MERCHANT_CONFLICTS_SQL = store_ctes() + """,
fm AS (SELECT flyer_id, merchant_id, count(*) AS n FROM store WHERE merchant_id NOT IN ('null', '')
       GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY flyer_id ORDER BY n DESC, merchant_id) AS r,
                  count(*) OVER (PARTITION BY flyer_id) AS merchants,
                  sum(n) OVER (PARTITION BY flyer_id) AS total FROM fm)
SELECT flyer_id, merchants, merchant_id AS top_merchant, n / total AS top_share
FROM ranked WHERE r = 1 AND merchants > 1"""

ABSENT_AND_NULL_USERS_SQL = pair_ctes() + """,
per_user AS (SELECT user_id, count(*) AS flyer_events FROM flyer GROUP BY user_id),
p AS (SELECT user_id, count(duration) AS timed FROM pairs GROUP BY user_id)
SELECT user_id, CASE WHEN p.user_id IS NULL THEN 'no_pair' ELSE 'no_timed_pair' END AS reason, flyer_events
FROM per_user LEFT JOIN p USING (user_id) WHERE p.user_id IS NULL OR p.timed = 0"""

DAILY_FLYER_ACTIVITY_SQL = flyer_ctes() + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, flyer_id,
       count(*) FILTER (WHERE event = 'flyer_open') AS opens,
       count(*) FILTER (WHERE event = 'flyer_close') AS closes, count(DISTINCT user_id) AS users
FROM flyer WHERE event_time IS NOT NULL GROUP BY 1, 2"""

BATCH_PREVIEW_SQL = """
WITH w AS (SELECT DISTINCT payload_id, seq, "timestamp", user_id, event, flyer_id, merchant_id FROM flyer_events),
r AS (SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY seq) AS rank,
             count(*) OVER (PARTITION BY payload_id) AS batch_size FROM w)
SELECT payload_id, batch_size, CAST(rank AS INTEGER) AS rank, seq, "timestamp", user_id, event, flyer_id,
       merchant_id
FROM r WHERE rank <= 20"""

COMPACT_EVENT_LOG_SQL = """
SELECT seq, payload_id, ingested_at, "timestamp", user_id, event, flyer_id, merchant_id
FROM (SELECT DISTINCT * FROM flyer_events)
QUALIFY row_number() OVER (PARTITION BY coalesce(user_id, 'null') || '_' || coalesce("timestamp", 'null')
                           ORDER BY seq DESC) = 1"""

PREFILTERED_INGEST_REPORT_SQL = pair_ctes(
    "(SELECT * FROM flyer_events WHERE event IN ('flyer_open', 'flyer_close'))"
) + "\n" + report_select()
