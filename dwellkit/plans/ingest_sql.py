"""DuckDB statements of the payload ingest jobs in dwellkit.plans.ingest."""

from dwellkit.plans.sql_common import KEYED_CTE, PAIRS_CTE, flyer_cte, report_select

# First copy of each payload id, its copies, and whether its body is readable.
_PAYLOADS_CTE = """firsts AS (
  SELECT payload_id, min(received_at) AS received_at, arg_min(body, received_at) AS body, count(*) AS copies
  FROM event_payloads GROUP BY payload_id),
checked AS (
  SELECT *, CASE WHEN body IS NULL THEN 'null'
                 WHEN regexp_full_match(body, '\\s*') THEN 'empty'
                 WHEN NOT json_valid(body) OR json_type(body) NOT IN ('ARRAY', 'OBJECT') THEN 'invalid_json'
            END AS reason
  FROM firsts)"""

PAYLOAD_REJECTS_SQL = "WITH " + _PAYLOADS_CTE + """
SELECT payload_id, received_at, reason, copies, CAST(length(body) AS INTEGER) AS body_chars
FROM checked WHERE reason IS NOT NULL"""

# Accepted element objects with pos and a seq above the log's.
_INGESTED_CTE = "WITH " + _PAYLOADS_CTE + """,
accepted AS (
  SELECT payload_id, received_at, CASE WHEN json_type(body) = 'ARRAY' THEN body ELSE '[' || body || ']' END AS arr
  FROM checked WHERE reason IS NULL AND payload_id NOT IN (SELECT payload_id FROM flyer_events)),
based AS (
  SELECT *, (SELECT max(seq) FROM flyer_events) + 1
            + coalesce(sum(CAST(json_array_length(arr) AS BIGINT)) OVER (ORDER BY received_at, payload_id
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS seq_base
  FROM accepted),
elems AS (
  SELECT payload_id, received_at, seq_base, CAST(i AS INTEGER) AS pos,
         json_extract(arr, '$[' || i || ']') AS e
  FROM based, range(CAST(json_array_length(arr) AS BIGINT)) r(i)),
ingested AS (
  SELECT payload_id, pos, received_at, CAST(seq_base + pos AS BIGINT) AS seq,
         coalesce(json_extract_string(e, '$.timestamp'), 'null') AS "timestamp",
         coalesce(json_extract_string(e, '$.user_id'), 'null') AS user_id,
         coalesce(json_extract_string(e, '$.event'), 'null') AS event,
         coalesce(json_extract_string(e, '$.flyer_id'), 'null') AS flyer_id,
         coalesce(json_extract_string(e, '$.merchant_id'), 'null') AS merchant_id
  FROM elems WHERE json_type(e) = 'OBJECT')"""

INGEST_EVENT_PAYLOADS_SQL = _INGESTED_CTE + """
SELECT payload_id, pos, received_at, seq, user_id || '_' || "timestamp" AS key,
       "timestamp", user_id, event, flyer_id, merchant_id
FROM ingested"""

_MERGED_CTE = _INGESTED_CTE + """,
""" + KEYED_CTE.format(source="flyer_events", s="") + """,
writes AS (
  SELECT 0 AS src, seq, key, 'log' AS source, payload_id, "timestamp", user_id, event, flyer_id, merchant_id
  FROM keyed
  UNION ALL
  SELECT 1, seq, user_id || '_' || "timestamp", 'payload', payload_id, "timestamp", user_id, event, flyer_id,
         merchant_id
  FROM ingested),
merged AS (
  SELECT * FROM writes QUALIFY row_number() OVER (PARTITION BY key ORDER BY src DESC, seq DESC) = 1)"""

UPSERT_PAYLOADS_INTO_STORE_SQL = _MERGED_CTE + """
SELECT key, source, payload_id, "timestamp", user_id, event, flyer_id, merchant_id FROM merged"""

PAYLOADS_TO_REPORT_SQL = (
    _MERGED_CTE + ",\nstore AS (SELECT * FROM merged),\n" + flyer_cte() + ",\n"
    + PAIRS_CTE.format(s="") + "\n" + report_select()
)

PAYLOAD_REJECTS_BY_DAY_SQL = "WITH " + _PAYLOADS_CTE + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, reason, count(*) AS payloads,
       CAST(sum(copies) AS BIGINT) AS copies, max(CAST(length(body) AS INTEGER)) AS max_body_chars
FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2"""

# An event ends with a brace, so the longest valid beginning that ends with one holds them all.
RECOVER_TRUNCATED_PAYLOADS_SQL = "WITH " + _PAYLOADS_CTE + """,
closed AS (
  SELECT payload_id, received_at, arg_max(substr(body, 1, i + 1) || ']', i) AS arr
  FROM checked, range(CAST(length(body) AS BIGINT)) r(i)
  WHERE reason = 'invalid_json' AND regexp_matches(body, '^\\s*\\[') AND substr(body, i + 1, 1) = '}'
    AND json_valid(substr(body, 1, i + 1) || ']')
  GROUP BY 1, 2),
elems AS (
  SELECT payload_id, CAST(i AS INTEGER) AS pos, received_at, json_extract(arr, '$[' || i || ']') AS e
  FROM closed, range(CAST(json_array_length(arr) AS BIGINT)) r(i)),
texts AS (
  SELECT payload_id, pos, received_at,
         coalesce(json_extract_string(e, '$.timestamp'), 'null') AS "timestamp",
         coalesce(json_extract_string(e, '$.user_id'), 'null') AS user_id,
         coalesce(json_extract_string(e, '$.event'), 'null') AS event,
         coalesce(json_extract_string(e, '$.flyer_id'), 'null') AS flyer_id,
         coalesce(json_extract_string(e, '$.merchant_id'), 'null') AS merchant_id
  FROM elems WHERE json_type(e) = 'OBJECT')
SELECT payload_id, pos, received_at, user_id || '_' || "timestamp" AS key, "timestamp", user_id, event, flyer_id, merchant_id
FROM texts"""
