"""DuckDB statements of the jobs in dwellkit.plans.audience."""

from dwellkit.plans.history_sql import DAILY_REPORT_SNAPSHOTS_SQL
from dwellkit.plans.sql_common import event_time_sql, flyer_ctes, store_ctes

SHOPPING_LIST_ATTRIBUTION_SQL = store_ctes() + """,
timed AS (SELECT *, """ + event_time_sql('"timestamp"') + """ AS event_time FROM store),
ranked AS (
  SELECT l.key, l.user_id, l.event_time, o.flyer_id, o.merchant_id, o.event_time AS opened,
         row_number() OVER (PARTITION BY l.key ORDER BY o.event_time DESC NULLS LAST, o.key DESC) AS r
  FROM timed l LEFT JOIN timed o ON o.user_id = l.user_id AND o.event = 'flyer_open' AND o.event_time <= l.event_time
  WHERE l.event = 'shopping_list_open')
SELECT key, user_id, event_time, flyer_id, merchant_id, CAST(epoch(event_time) - epoch(opened) AS BIGINT) AS seconds_since
FROM ranked WHERE r = 1"""

FLYERS_READ_TOGETHER_SQL = store_ctes() + """,
readers AS (
  SELECT DISTINCT user_id, flyer_id FROM store
  WHERE event = 'flyer_open' AND user_id NOT IN ('null', '') AND flyer_id NOT IN ('null', '')),
sizes AS (SELECT flyer_id, count(*) AS readers FROM readers GROUP BY 1),
shared AS (
  SELECT a.flyer_id, b.flyer_id AS other_flyer_id, count(*) AS shared_readers
  FROM readers a JOIN readers b ON a.user_id = b.user_id AND a.flyer_id <> b.flyer_id GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY flyer_id ORDER BY shared_readers DESC, other_flyer_id) AS INT) AS rank FROM shared)
SELECT flyer_id, rank, other_flyer_id, shared_readers, shared_readers / readers AS share
FROM ranked JOIN sizes USING (flyer_id) WHERE rank <= 10"""

FLYER_IDLE_GAP_QUANTILES_SQL = store_ctes() + """,
flyer AS (
  SELECT *, CAST(epoch(""" + event_time_sql('"timestamp"') + """) AS BIGINT) AS t FROM store WHERE event IN ('flyer_open', 'flyer_close')),
pairs AS (
  SELECT flyer_id, event, lead(event) OVER w AS next_event, lead(t) OVER w - t AS gap
  FROM flyer WINDOW w AS (PARTITION BY user_id, flyer_id ORDER BY t NULLS FIRST, key)),
sorted AS (
  SELECT flyer_id, list(gap ORDER BY gap) AS g FROM pairs
  WHERE event = 'flyer_close' AND next_event = 'flyer_open' AND gap IS NOT NULL GROUP BY 1)
SELECT flyer_id, len(g) AS gaps, CAST(list_sum(g) AS BIGINT) AS idle_seconds, g[(len(g) * 50 + 99) // 100] AS p50,
       g[(len(g) * 90 + 99) // 100] AS p90, g[(len(g) * 99 + 99) // 100] AS p99
FROM sorted"""

WEEKLY_READER_RETENTION_SQL = flyer_ctes() + """,
active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week FROM flyer WHERE event_time IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_week, week, cohort_users, count(*) AS active_users
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL"""

USER_DWELL_TREND_SQL = "WITH daily AS (" + DAILY_REPORT_SNAPSHOTS_SQL + """)
SELECT a.user_id, a.day, a.avg_time_on_flyer_per_user_hours AS hours, b.avg_time_on_flyer_per_user_hours AS hours_week_before,
       CAST(CAST(hours AS DECIMAL(18, 2)) - CAST(hours_week_before AS DECIMAL(18, 2)) AS DOUBLE) AS change
FROM daily a JOIN daily b ON a.user_id = b.user_id AND a.day = b.day + 7"""

USER_FLYER_RECOMMENDATIONS_SQL = store_ctes() + """,
own AS (
  SELECT DISTINCT user_id, flyer_id FROM store
  WHERE event = 'flyer_open' AND user_id NOT IN ('null', '') AND flyer_id NOT IN ('null', '')),
together AS (""" + FLYERS_READ_TOGETHER_SQL + """),
candidates AS (
  SELECT o.user_id, t.other_flyer_id AS flyer_id, count(*) AS suggested_by, CAST(sum(t.shared_readers) AS BIGINT) AS strength
  FROM own o JOIN together t USING (flyer_id)
  WHERE NOT EXISTS (FROM own x WHERE x.user_id = o.user_id AND x.flyer_id = t.other_flyer_id) GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY suggested_by DESC, strength DESC, flyer_id) AS INT) AS rank,
       flyer_id, suggested_by, strength
FROM candidates QUALIFY rank <= 10"""

APP_SESSIONS_SQL = store_ctes() + """,
timed AS (SELECT *, """ + event_time_sql('"timestamp"') + """ AS moment FROM store WHERE user_id NOT IN ('null', '')),
marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 30 MINUTE, true) AS begins
  FROM timed WHERE moment IS NOT NULL),
numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS events,
       count(DISTINCT flyer_id) FILTER (event = 'flyer_open' AND flyer_id NOT IN ('null', '')) AS flyers
FROM numbered GROUP BY user_id, session"""

FLYER_SHOPPING_FUNNEL_SQL = store_ctes() + """,
timed AS (
  SELECT *, """ + event_time_sql('"timestamp"') + """ AS moment FROM store
  WHERE user_id NOT IN ('null', '') AND flyer_id NOT IN ('null', '')),
opens AS (SELECT user_id, flyer_id, min(moment) AS moment FROM timed WHERE event = 'flyer_open' AND moment IS NOT NULL GROUP BY 1, 2),
views AS (
  SELECT user_id, flyer_id, min(v.moment) AS moment FROM opens o JOIN timed v USING (user_id, flyer_id)
  WHERE v.event = 'flyer_item_view' AND v.moment >= o.moment GROUP BY 1, 2),
adds AS (
  SELECT DISTINCT user_id, flyer_id, true AS added FROM views v JOIN timed a USING (user_id, flyer_id)
  WHERE a.event = 'shopping_list_add' AND a.moment >= v.moment)
SELECT flyer_id, count(*) AS openers, count(v.moment) AS viewers, count(added) AS adders
FROM opens LEFT JOIN views v USING (user_id, flyer_id) LEFT JOIN adds USING (user_id, flyer_id) GROUP BY 1"""
