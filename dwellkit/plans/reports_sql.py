"""DuckDB statements of the report jobs in dwellkit.plans.reports."""

from dwellkit.plans.sql_common import flyer_ctes, hours_sql, pair_ctes, report_select

AVG_TIME_ON_FLYER_SQL = pair_ctes() + "\n" + report_select()

FLYER_PAIRS_SQL = pair_ctes() + """
SELECT start_key, end_key, user_id, flyer_id, start_time, end_time, duration FROM pairs"""

FLYER_EVENT_RANKS_SQL = flyer_ctes() + """
SELECT key, user_id, flyer_id, event, event_time,
       CAST(row_number() OVER (PARTITION BY user_id, flyer_id ORDER BY t ASC NULLS FIRST, key) AS INTEGER)
         AS row_number
FROM flyer"""

USER_DWELL_TOTALS_SQL = pair_ctes() + """
SELECT user_id, CAST(sum(duration) AS BIGINT) AS total_duration, count(duration) AS num_sessions,
       CAST(sum(duration) AS DOUBLE) / nullif(count(duration), 0) AS avg_seconds
FROM pairs GROUP BY user_id"""

USER_FLYER_DWELL_SQL = flyer_ctes() + """,
p AS (SELECT user_id, flyer_id, lead(t) OVER (PARTITION BY user_id, flyer_id ORDER BY t NULLS FIRST, key) - t AS d
      FROM flyer)
SELECT user_id, flyer_id, count(*) AS events, count(d) AS pairs, CAST(sum(d) AS BIGINT) AS span_seconds
FROM p GROUP BY user_id, flyer_id"""

FLYER_DWELL_REPORT_SQL = pair_ctes() + f"""
SELECT flyer_id, {hours_sql('CAST(sum(duration) AS BIGINT)', 'count(duration)')} AS hours,
       count(duration) AS pairs, count(DISTINCT user_id) AS users
FROM pairs GROUP BY flyer_id"""

MERCHANT_DWELL_REPORT_SQL = pair_ctes() + f"""
SELECT merchant_id, {hours_sql('CAST(sum(duration) AS BIGINT)', 'count(duration)')} AS hours,
       count(duration) AS pairs, count(DISTINCT user_id) AS users, count(DISTINCT flyer_id) AS flyers
FROM pairs GROUP BY merchant_id"""

MERCHANT_USER_REPORT_SQL = pair_ctes() + f"""
SELECT merchant_id, user_id, {hours_sql('CAST(sum(duration) AS BIGINT)', 'count(duration)')} AS hours,
       count(duration) AS pairs
FROM pairs GROUP BY merchant_id, user_id"""

MERCHANT_REACH_SQL = pair_ctes() + f"""
SELECT merchant_id, count(DISTINCT user_id) AS users,
       {hours_sql('CAST(sum(duration) AS BIGINT)', '1')} AS total_hours
FROM pairs WHERE duration IS NOT NULL GROUP BY merchant_id"""

DAILY_USER_DWELL_SQL = pair_ctes() + f"""
SELECT user_id, CAST(timezone('UTC', start_time) AS DATE) AS day,
       {hours_sql('CAST(sum(duration) AS BIGINT)', 'count(duration)')} AS hours, count(duration) AS pairs
FROM pairs WHERE duration IS NOT NULL GROUP BY 1, 2"""

TOP_FLYERS_PER_MERCHANT_SQL = pair_ctes() + """,
totals AS (SELECT merchant_id, flyer_id, CAST(sum(duration) AS BIGINT) AS total_seconds
           FROM pairs WHERE duration IS NOT NULL GROUP BY 1, 2)
SELECT merchant_id, CAST(rank AS INTEGER) AS rank, flyer_id, total_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY total_seconds DESC, flyer_id) AS rank
  FROM totals) WHERE rank <= 5"""

TOP_USERS_BY_DWELL_SQL = pair_ctes() + """,
report AS (""" + report_select() + """)
SELECT CAST(row_number() OVER (ORDER BY avg_time_on_flyer_per_user_hours DESC, user_id) AS INTEGER) AS rank,
       user_id, avg_time_on_flyer_per_user_hours
FROM report WHERE avg_time_on_flyer_per_user_hours IS NOT NULL
ORDER BY rank LIMIT 100"""

USER_DWELL_HISTOGRAM_SQL = pair_ctes() + """,
report AS (""" + report_select() + """)
SELECT CAST(floor(avg_time_on_flyer_per_user_hours) AS BIGINT) AS bucket, count(*) AS users
FROM report GROUP BY 1"""

PAIR_KIND_PROFILE_SQL = flyer_ctes() + f""",
o AS (SELECT event AS start_event, lead(event) OVER w AS end_event, lead(key) OVER w AS nk,
             lead(t) OVER w - t AS duration
      FROM flyer WINDOW w AS (PARTITION BY user_id, flyer_id ORDER BY t NULLS FIRST, key))
SELECT start_event, end_event, count(*) AS pairs, count(duration) AS timed_pairs,
       {hours_sql('CAST(sum(duration) AS BIGINT)', '1')} AS total_hours,
       {hours_sql('CAST(sum(duration) AS BIGINT)', 'count(duration)')} AS mean_hours
FROM o WHERE nk IS NOT NULL GROUP BY 1, 2"""
