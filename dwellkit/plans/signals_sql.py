"""DuckDB statements of the signal and request jobs in dwellkit.plans.signals."""



REFRESH_TICKS_SQL = """
SELECT to_timestamp(floor(epoch_us(sent_at) / 10000000) * 10) AS tick_start, count(*) AS signals,
       min(signal_id) AS first_signal_id
FROM refresh_signals GROUP BY 1"""

UNSIGNALLED_WRITES_SQL = """
WITH w AS (SELECT payload_id, min(ingested_at) AS ingested_at FROM flyer_events GROUP BY payload_id)
SELECT payload_id, ingested_at,
       (SELECT count(*) FROM refresh_signals s
        WHERE s.sent_at > w.ingested_at AND s.sent_at <= w.ingested_at + INTERVAL 1 HOUR)
         AS signals_before_next_hour
FROM w
WHERE NOT EXISTS (SELECT 1 FROM refresh_signals s
                  WHERE s.sent_at >= w.ingested_at AND s.sent_at <= w.ingested_at + INTERVAL 1 SECOND)"""

# Report size at each known request: users with a (user, flyer) group of two
# or more flyer events in the store built from rows stored by then.
SERVE_REPORT_REQUESTS_SQL = """
WITH req AS (
  SELECT request_id, requested_at, filter[1] AS selector, coalesce(filter[1] = 'all', false) AS known
  FROM report_requests),
sized AS (
  SELECT r.request_id,
    (SELECT count(DISTINCT user_id) FROM (
       SELECT user_id, flyer_id FROM (
         SELECT coalesce(user_id, 'null') AS user_id, coalesce(event, 'null') AS event,
                coalesce(flyer_id, 'null') AS flyer_id
         FROM flyer_events f WHERE f.ingested_at <= r.requested_at
         QUALIFY row_number() OVER (PARTITION BY coalesce(user_id, 'null') || '_' || coalesce("timestamp", 'null')
                                    ORDER BY seq DESC) = 1)
       WHERE event IN ('flyer_open', 'flyer_close')
       GROUP BY user_id, flyer_id HAVING count(*) >= 2)) AS n
  FROM req r WHERE known)
SELECT request_id, requested_at, selector, known, CASE WHEN known THEN n END AS rows_returned
FROM req LEFT JOIN sized USING (request_id)"""

REPORT_READ_STALENESS_SQL = """
WITH writes AS (SELECT DISTINCT payload_id, ingested_at FROM flyer_events),
refreshes AS (
  SELECT DISTINCT to_timestamp(floor(epoch_us(sent_at) / 10000000) * 10 + 10) AS refreshed_at FROM refresh_signals),
reads AS (
  SELECT request_id, requested_at, (SELECT max(refreshed_at) FROM refreshes WHERE refreshed_at <= requested_at) AS refreshed_at
  FROM report_requests WHERE filter[1] = 'all')
SELECT r.request_id, r.requested_at, r.refreshed_at, count(w.ingested_at) AS missing_writes, min(w.ingested_at) AS oldest_missing
FROM reads r LEFT JOIN writes w
  ON w.ingested_at <= r.requested_at AND (r.refreshed_at IS NULL OR w.ingested_at >= r.refreshed_at)
GROUP BY ALL"""
