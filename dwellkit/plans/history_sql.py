"""DuckDB statements of the history jobs in dwellkit.plans.history."""

from dwellkit.plans.sql_common import event_time_sql, hours_sql, pair_ctes, report_select

# The default cutoff: half of the largest seq, as dwellkit.plans.history uses.
_CUTOFF = "(SELECT max(seq) // 2 FROM flyer_events)"

REPORT_AS_OF_SEQ_SQL = pair_ctes(f"(SELECT * FROM flyer_events WHERE seq <= {_CUTOFF})") + "\n" + report_select()

REPORT_VERSION_DIFF_SQL = (
    pair_ctes(f"(SELECT * FROM flyer_events WHERE seq <= {_CUTOFF})", "_old")
    + ",\nold AS (" + report_select("pairs_old") + "),\n"
    + pair_ctes("flyer_events", "_new", with_=False)
    + ",\nnew AS (" + report_select("pairs_new") + ")\n"
    + """SELECT user_id,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.avg_time_on_flyer_per_user_hours AS old_hours, n.avg_time_on_flyer_per_user_hours AS new_hours
FROM old o FULL OUTER JOIN new n USING (user_id)
WHERE o.user_id IS NULL OR n.user_id IS NULL
   OR o.avg_time_on_flyer_per_user_hours IS DISTINCT FROM n.avg_time_on_flyer_per_user_hours"""
)

# The report at the end of every store day, rebuilt from scratch per day.
DAILY_REPORT_SNAPSHOTS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(
    (SELECT min(CAST(timezone('UTC', ingested_at) AS DATE)) FROM flyer_events),
    (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM flyer_events) + INTERVAL 1 DAY,
    INTERVAL 1 DAY) r(d)),
keyed AS (
  SELECT d.day, f.seq, coalesce(f."timestamp", 'null') AS "timestamp", coalesce(f.user_id, 'null') AS user_id,
         coalesce(f.event, 'null') AS event, coalesce(f.flyer_id, 'null') AS flyer_id,
         coalesce(f.user_id, 'null') || '_' || coalesce(f."timestamp", 'null') AS key
  FROM days d JOIN flyer_events f ON f.ingested_at < CAST(d.day + INTERVAL 1 DAY AS TIMESTAMPTZ)),
store AS (SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY day, key ORDER BY seq DESC) = 1),
flyer AS (
  SELECT day, key, user_id, flyer_id, CAST(epoch(""" + event_time_sql('"timestamp"') + """) AS BIGINT) AS t
  FROM store WHERE event IN ('flyer_open', 'flyer_close')),
pairs AS (
  SELECT day, user_id, lead(t) OVER (PARTITION BY day, user_id, flyer_id ORDER BY t NULLS FIRST, key) - t AS d,
         lead(key) OVER (PARTITION BY day, user_id, flyer_id ORDER BY t NULLS FIRST, key) AS nk
  FROM flyer)
SELECT day, user_id, """ + hours_sql("CAST(sum(d) AS BIGINT)", "count(d)") + """ AS avg_time_on_flyer_per_user_hours
FROM pairs WHERE nk IS NOT NULL GROUP BY day, user_id"""

# Per user and batch touching the user: the user's report row after that batch,
# rebuilt from the user's rows of all batches up to it, against the previous one.
REPORT_CHANGELOG_BY_BATCH_SQL = """
WITH batches AS (SELECT payload_id, min(seq) AS c FROM flyer_events GROUP BY payload_id),
r AS (
  SELECT b.c, f.seq, coalesce(f."timestamp", 'null') AS "timestamp", coalesce(f.user_id, 'null') AS user_id,
         coalesce(f.event, 'null') AS event, coalesce(f.flyer_id, 'null') AS flyer_id
  FROM flyer_events f JOIN batches b USING (payload_id)),
touch AS (SELECT DISTINCT user_id, c FROM r),
snap AS (
  SELECT t.c AS at_c, r.*, r.user_id || '_' || r."timestamp" AS key
  FROM touch t JOIN r ON r.user_id = t.user_id AND r.c <= t.c),
store AS (SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY user_id, at_c, key ORDER BY seq DESC) = 1),
flyer AS (
  SELECT at_c, user_id, flyer_id, key, CAST(epoch(""" + event_time_sql('"timestamp"') + """) AS BIGINT) AS t
  FROM store WHERE event IN ('flyer_open', 'flyer_close')),
pairs AS (
  SELECT at_c, user_id,
         lead(t) OVER (PARTITION BY at_c, user_id, flyer_id ORDER BY t NULLS FIRST, key) - t AS d,
         lead(key) OVER (PARTITION BY at_c, user_id, flyer_id ORDER BY t NULLS FIRST, key) AS nk
  FROM flyer),
vals AS (
  SELECT at_c, user_id, """ + hours_sql("CAST(sum(d) AS BIGINT)", "count(d)") + """ AS hours
  FROM pairs WHERE nk IS NOT NULL GROUP BY at_c, user_id),
states AS (
  SELECT t.user_id, t.c, v.user_id IS NOT NULL AS present, v.hours
  FROM touch t LEFT JOIN vals v ON v.user_id = t.user_id AND v.at_c = t.c),
diffs AS (
  SELECT *, coalesce(lag(present) OVER w, false) AS was, lag(hours) OVER w AS was_hours
  FROM states WINDOW w AS (PARTITION BY user_id ORDER BY c))
SELECT b.payload_id, user_id,
       CASE WHEN was AND NOT present THEN 'removed' WHEN present AND NOT was THEN 'added' ELSE 'changed' END
         AS change,
       hours
FROM diffs JOIN batches b USING (c)
WHERE was <> present OR (was AND present AND hours IS DISTINCT FROM was_hours)"""

MERCHANT_WEEKLY_RESTATEMENT_SQL = "WITH weeks AS (" + """
  SELECT CAST(w AS DATE) AS week FROM (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 7 DAY)) AS w FROM (
      SELECT date_trunc('week', timezone('UTC', et)) AS d
      FROM (SELECT """ + event_time_sql('"timestamp"') + """ AS et FROM flyer_events) WHERE et IS NOT NULL))),
versions AS (
  SELECT week, true AS sent, e.* FROM weeks, flyer_events e WHERE ingested_at < timezone('UTC', CAST(week + 7 AS TIMESTAMP))
  UNION ALL SELECT week, false, e.* FROM weeks, flyer_events e),
keyed AS (
  SELECT week, sent, seq, coalesce(user_id, 'null') AS user_id, coalesce(event, 'null') AS event, coalesce(flyer_id, 'null') AS flyer_id,
         coalesce(merchant_id, 'null') AS merchant_id, """ + event_time_sql('"timestamp"') + """ AS et,
         coalesce(user_id, 'null') || '_' || coalesce("timestamp", 'null') AS key
  FROM versions),
store AS (SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY week, sent, key ORDER BY seq DESC) = 1),
pairs AS (
  SELECT week, sent, merchant_id, lead(et) OVER w AS end_time, CAST(epoch(lead(et) OVER w) - epoch(et) AS BIGINT) AS duration
  FROM store WHERE event IN ('flyer_open', 'flyer_close')
  WINDOW w AS (PARTITION BY week, sent, user_id, flyer_id ORDER BY et NULLS FIRST, key)),
sums AS (
  SELECT merchant_id, week, count(*) FILTER (sent) AS sent_pairs, count(*) FILTER (NOT sent) AS final_pairs,
         CAST(sum(duration) FILTER (sent) AS BIGINT) AS s, CAST(sum(duration) FILTER (NOT sent) AS BIGINT) AS f
  FROM pairs WHERE duration IS NOT NULL AND CAST(date_trunc('week', timezone('UTC', end_time)) AS DATE) = week GROUP BY 1, 2)
SELECT merchant_id, week, sent_pairs, final_pairs, """ + hours_sql("s", "sent_pairs") + " AS sent_hours, " + hours_sql(
    "f", "final_pairs") + """ AS final_hours
FROM sums"""
