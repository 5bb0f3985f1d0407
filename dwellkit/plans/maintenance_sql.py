"""DuckDB statement of the job in dwellkit.plans.maintenance."""

# For every day with writes, the store of all rows up to then, rebuilt from scratch.
DAILY_STORAGE_MAINTENANCE_SQL = """
WITH log AS (
  SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS written, coalesce(user_id, 'null') || '_' || coalesce("timestamp", 'null') AS key
  FROM flyer_events),
days AS (SELECT written AS day, count(DISTINCT seq) AS new_rows FROM log GROUP BY 1),
store AS (
  SELECT day, coalesce(user_id, 'null') AS user_id, coalesce(flyer_id, 'null') AS flyer_id, event
  FROM days JOIN log ON written <= day QUALIFY row_number() OVER (PARTITION BY day, key ORDER BY seq DESC) = 1),
sizes AS (SELECT day, count(*) AS store_rows FROM store GROUP BY 1),
users AS (
  SELECT day, count(DISTINCT user_id) AS report_users FROM (
    SELECT day, user_id, flyer_id FROM store WHERE event IN ('flyer_open', 'flyer_close') GROUP BY ALL HAVING count(*) > 1)
  GROUP BY 1)
SELECT day, new_rows, lag(store_rows, 1, 0) OVER (ORDER BY day) + new_rows - store_rows AS removed_rows, store_rows,
       coalesce(report_users, 0) AS report_users
FROM days JOIN sizes USING (day) LEFT JOIN users USING (day)"""
