"""DuckDB statement of the JSON export in dwellkit.plans.exports.

The approximate jobs have no exact statement; tests bound their error
against exact counts instead.
"""

from dwellkit.plans.sql_common import event_time_sql, pair_ctes, report_select

REPORT_EXPORT_JSON_SQL = pair_ctes() + ",\nreport AS (" + report_select() + """)
SELECT user_id, CAST(json_object('user_id', user_id,
                                 'avg_time_on_flyer_per_user_hours', avg_time_on_flyer_per_user_hours) AS VARCHAR)
         AS json
FROM report"""

# Exact counterparts the approximations are checked against.
EXACT_USERS_PER_FLYER_SQL = pair_ctes() + """
SELECT flyer_id, count(DISTINCT user_id) AS users FROM flyer GROUP BY flyer_id"""

EXACT_DAILY_ACTIVE_USERS_SQL = pair_ctes() + f""",
t AS (SELECT user_id, CAST(timezone('UTC', et) AS DATE) AS day
      FROM (SELECT user_id, {event_time_sql('"timestamp"')} AS et FROM store))
SELECT day, count(DISTINCT user_id) AS users FROM t WHERE day IS NOT NULL GROUP BY day"""

EXACT_PAIR_DURATION_QUANTILES_SQL = pair_ctes() + """,
r AS (SELECT flyer_id, duration, row_number() OVER (PARTITION BY flyer_id ORDER BY duration) AS rk,
             count(*) OVER (PARTITION BY flyer_id) AS n FROM pairs WHERE duration IS NOT NULL)
SELECT flyer_id, any_value(n) AS pairs, list(duration ORDER BY rk) AS durations FROM r GROUP BY flyer_id"""
