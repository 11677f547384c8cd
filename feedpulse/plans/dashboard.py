"""Dashboard jobs: daily app, feed and messenger KPIs, a one-day breakdown and a trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date
from feedpulse.operators import activity, dashboard, kpi
from feedpulse.operators import warehouse as wh
from feedpulse.plans import etl
from feedpulse.plans.defaults import AS_OF, LOG_START
from feedpulse.plans.warehouse import APP_DAILY_ACTIVITY_SQL, DIM_USERS_SQL
from feedpulse.session import apply_job_conf, run_dir
from feedpulse.sources import Tables
from feedpulse.sources.logs import feed_events, sent_messages


def app_kpis(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily users by service mix, new users, 7-day retention, CTR, messages per user."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    feed_ev, msg_ev = feed_events(t.feed, LOG_START, as_of), sent_messages(t.messages, LOG_START, as_of)
    cube = wh.app_daily_activity(feed_ev, msg_ev, None, as_of)
    return kpi.app_kpis(spark, cube, LOG_START, as_of)


def feed_kpis(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily feed users, new users, retention, CTR, posts and per-user rates."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    feed_ev = feed_events(Tables(spark, root).feed, LOG_START, as_of)
    return kpi.feed_kpis(spark, wh.fact_daily_feed(feed_ev), feed_ev, LOG_START, as_of)


def messenger_kpis(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily senders, receivers, new users, retention, ratios and sending gap."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    msg_ev = sent_messages(Tables(spark, root).messages, LOG_START, as_of)
    return kpi.messenger_kpis(spark, wh.fact_daily_messenger(msg_ev), LOG_START, as_of)


def kpi_breakdown(spark: SparkSession, root: str, day: dt.date = AS_OF) -> DataFrame:
    """One day's figures by gender, age group, OS, source, country, city and source/OS."""
    apply_job_conf(spark)
    day = as_date(day)
    t = Tables(spark, root)
    feed_ev, msg_ev = feed_events(t.feed, LOG_START, day), sent_messages(t.messages, LOG_START, day)
    dims = wh.dim_users(feed_ev, msg_ev, day).drop("version", "exp_group")
    ud = activity.user_days(feed_ev.where(F.col("date") == F.lit(day)), msg_ev.where(F.col("date") == F.lit(day)))
    return kpi.kpi_breakdown(ud, dims)


def kpi_trend(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Thirty-day metric series beside the thirty days before, with weekly change."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    start = max(LOG_START, as_of - dt.timedelta(days=59))
    ud = activity.user_days(feed_events(t.feed, start, as_of), sent_messages(t.messages, start, as_of))
    return kpi.kpi_trend(spark, ud, LOG_START, as_of)


def product_dashboard(spark: SparkSession, root: str, day: dt.date = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Bring the stored warehouse up to ``day``, then serve all app, feed and messenger figures from it.

    Run nightly on one ``warehouse_dir``, it loads the new day and dates with late
    rows, merges them into the stored state of the users, and reads two days of facts.
    """
    apply_job_conf(spark)
    day = as_date(day)
    t, base = Tables(spark, root), warehouse_dir or run_dir(spark, "warehouse")
    etl.load_changed_dates(spark, t, base, LOG_START, day)
    history = etl.user_history(spark, base, day)
    feed, messenger, posts = (etl.stored_table(spark, base, name, day - dt.timedelta(days=7), day)
                              for name in ("fact_daily_feed", "fact_daily_messenger", "fact_daily_posts"))
    return dashboard.product_dashboard(feed, messenger, posts, history, day, LOG_START)


_FEED = ("SELECT user_id, post_id, action, time, CAST(time AS DATE) AS date FROM feed_actions "
         "WHERE action IN ('view', 'like') AND time >= TIMESTAMP '2026-01-05' AND time < TIMESTAMP '2026-04-06'")
_MSG = ("SELECT user_id, receiver_id, time, CAST(time AS DATE) AS date FROM message_actions "
        "WHERE receiver_id IS NOT NULL AND time >= TIMESTAMP '2026-01-05' AND time < TIMESTAMP '2026-04-06'")

# Reference SQL (DuckDB) of the messenger KPIs at the default as_of.
MESSENGER_KPIS_SQL = f"""
WITH r AS (SELECT date, user_id AS uid, time, 1 AS sent FROM ({_MSG})
           UNION ALL SELECT date, receiver_id, time, 0 FROM ({_MSG})),
ud AS (SELECT date, uid, SUM(sent) AS sent, COUNT(*) - SUM(sent) AS recv,
              CASE WHEN SUM(sent) >= 2 THEN date_diff('second', MIN(time) FILTER (WHERE sent = 1),
                   MAX(time) FILTER (WHERE sent = 1)) / (SUM(sent) - 1) END AS gap
       FROM r GROUP BY date, uid),
f AS (SELECT uid, MIN(date) AS first FROM ud GROUP BY uid),
d AS (SELECT date, COUNT(*) FILTER (WHERE sent > 0) AS senders, COUNT(*) FILTER (WHERE recv > 0) AS receivers,
             COUNT(*) FILTER (WHERE date = first) AS new_users, COUNT(*) FILTER (WHERE date - first = 7) AS d7,
             SUM(sent) AS messages, AVG(gap) AS gap
      FROM ud JOIN f USING (uid) GROUP BY date),
spine AS (SELECT CAST(x AS DATE) AS date FROM generate_series(DATE '2026-01-05', DATE '2026-04-05', INTERVAL 1 DAY) t(x))
SELECT s.date, CAST(COALESCE(d.senders, 0) AS BIGINT) AS senders, CAST(COALESCE(d.receivers, 0) AS BIGINT) AS receivers,
       CAST(COALESCE(d.new_users, 0) AS BIGINT) AS new_users, d.d7 / NULLIF(e.new_users, 0) AS retention_7d,
       d.receivers / NULLIF(d.senders, 0) AS receiver_sender_ratio, CAST(COALESCE(d.messages, 0) AS BIGINT) AS messages,
       d.messages / NULLIF(d.senders, 0) AS messages_per_sender, d.gap AS avg_time_between_messages_sent
FROM spine s LEFT JOIN d ON d.date = s.date LEFT JOIN d e ON e.date = s.date - 7
"""

FEED_KPIS_SQL = f"""
WITH p AS (SELECT date, user_id, post_id, COUNT(*) FILTER (WHERE action = 'view') AS views,
                  COUNT(*) FILTER (WHERE action = 'like') AS likes,
                  MIN(time) FILTER (WHERE action = 'view') AS fv, MIN(time) FILTER (WHERE action = 'like') AS fl
           FROM ({_FEED}) GROUP BY ALL),
ud AS (SELECT date, user_id, COUNT(*) AS posts, SUM(views) AS views, SUM(likes) AS likes,
              SUM(date_diff('second', fv, fl) * (views + likes)) FILTER (WHERE fl >= fv)
                / SUM(views + likes) FILTER (WHERE fl >= fv) AS vl
       FROM p GROUP BY date, user_id),
f AS (SELECT user_id, MIN(date) AS first FROM ud GROUP BY user_id),
up AS (SELECT date, COUNT(DISTINCT post_id) AS unique_posts FROM p GROUP BY date),
d AS (SELECT date, COUNT(*) AS feed_users, COUNT(*) FILTER (WHERE date = first) AS new_users,
             COUNT(*) FILTER (WHERE date - first = 7) AS d7, SUM(views) AS views, SUM(likes) AS likes,
             SUM(posts) AS posts, AVG(vl) AS vl
      FROM ud JOIN f USING (user_id) GROUP BY date),
spine AS (SELECT CAST(x AS DATE) AS date FROM generate_series(DATE '2026-01-05', DATE '2026-04-05', INTERVAL 1 DAY) t(x))
SELECT s.date, CAST(COALESCE(d.feed_users, 0) AS BIGINT) AS feed_users, CAST(COALESCE(d.new_users, 0) AS BIGINT) AS new_users,
       d.d7 / NULLIF(e.new_users, 0) AS retention_7d, CAST(COALESCE(up.unique_posts, 0) AS BIGINT) AS unique_posts,
       CAST(COALESCE(d.views, 0) AS BIGINT) AS views, CAST(COALESCE(d.likes, 0) AS BIGINT) AS likes,
       d.likes / NULLIF(d.views, 0) AS ctr, d.likes / NULLIF(up.unique_posts, 0) AS likes_per_post,
       d.posts / NULLIF(d.feed_users, 0) AS posts_per_user, d.views / NULLIF(d.feed_users, 0) AS views_per_user,
       d.likes / NULLIF(d.feed_users, 0) AS likes_per_user, d.vl AS avg_view_to_like_seconds
FROM spine s LEFT JOIN d ON d.date = s.date LEFT JOIN d e ON e.date = s.date - 7 LEFT JOIN up ON up.date = s.date
"""


APP_KPIS_SQL = f"""
WITH c AS ({APP_DAILY_ACTIVITY_SQL}),
d AS (SELECT date, SUM(total_users) AS t, SUM(feed_only_users) AS fo, SUM(messenger_only_users) AS mo,
             SUM(both_services_users) AS b, SUM(new_users_lifetime_0) AS n0, SUM(users_lifetime_7d) AS n7d,
             SUM(new_users_7_days_ago) AS n7a, SUM(views) AS v, SUM(likes) AS l, SUM(messages_sent) AS s
      FROM c GROUP BY date),
spine AS (SELECT CAST(x AS DATE) AS date FROM generate_series(DATE '2026-01-05', DATE '2026-04-05', INTERVAL 1 DAY) t(x))
SELECT s.date, CAST(COALESCE(t, 0) AS BIGINT) AS total_users, CAST(COALESCE(fo, 0) AS BIGINT) AS feed_only_users,
       CAST(COALESCE(mo, 0) AS BIGINT) AS messenger_only_users, CAST(COALESCE(b, 0) AS BIGINT) AS both_services_users,
       CAST(COALESCE(n0, 0) AS BIGINT) AS new_users, n7d / NULLIF(n7a, 0) AS retention_7d, l / NULLIF(v, 0) AS ctr,
       s / NULLIF(t, 0) AS messages_per_user
FROM spine s LEFT JOIN d ON d.date = s.date
"""

KPI_BREAKDOWN_SQL = f"""
WITH f AS (SELECT user_id, COUNT(*) FILTER (WHERE action = 'view') AS v, COUNT(*) FILTER (WHERE action = 'like') AS l
           FROM ({_FEED}) WHERE date = DATE '2026-04-05' GROUP BY user_id),
m AS (SELECT user_id, COUNT(*) AS s FROM ({_MSG}) WHERE date = DATE '2026-04-05' GROUP BY user_id),
u AS (SELECT COALESCE(f.user_id, m.user_id) AS user_id, f.user_id IS NOT NULL AS is_feed, m.user_id IS NOT NULL AS is_msg,
             COALESCE(v, 0) AS v, COALESCE(l, 0) AS l, COALESCE(s, 0) AS s FROM f FULL JOIN m ON f.user_id = m.user_id),
p AS (SELECT u.*, d.gender, d.age, d.os, d.source, d.country, d.city FROM u LEFT JOIN ({DIM_USERS_SQL}) d USING (user_id)),
x AS (SELECT 'gender' AS dimension, CASE WHEN gender = 1 THEN 'female' WHEN gender = 0 THEN 'male' ELSE 'unknown' END AS value, * FROM p
      UNION ALL SELECT 'age_group', CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age <= 40 THEN '25-40'
                                         WHEN age <= 55 THEN '41-55' ELSE '56+' END, * FROM p
      UNION ALL SELECT 'os', os, * FROM p
      UNION ALL SELECT 'source', source, * FROM p
      UNION ALL SELECT 'country', country, * FROM p
      UNION ALL SELECT 'city', city, * FROM p
      UNION ALL SELECT 'source_os', COALESCE(source, 'NULL') || ' / ' || COALESCE(os, 'NULL'), * FROM p)
SELECT dimension, value, CAST(COUNT(*) AS BIGINT) AS users, CAST(COUNT(*) FILTER (WHERE is_feed) AS BIGINT) AS feed_users,
       CAST(COUNT(*) FILTER (WHERE is_msg) AS BIGINT) AS messenger_users, CAST(SUM(v) AS BIGINT) AS views,
       CAST(SUM(l) AS BIGINT) AS likes, SUM(l) / NULLIF(SUM(v), 0) AS ctr, CAST(SUM(s) AS BIGINT) AS messages
FROM x GROUP BY dimension, value
"""

KPI_TREND_SQL = f"""
WITH a AS (SELECT date, user_id, COUNT(*) FILTER (WHERE k = 'v') AS v, COUNT(*) FILTER (WHERE k = 'l') AS l,
                  COUNT(*) FILTER (WHERE k = 'm') AS s
           FROM (SELECT date, user_id, CASE WHEN action = 'view' THEN 'v' ELSE 'l' END AS k FROM ({_FEED})
                 UNION ALL SELECT date, user_id, 'm' FROM ({_MSG})) GROUP BY 1, 2),
d AS (SELECT date, COUNT(*) AS dau, SUM(v) AS views, SUM(l) AS likes, SUM(s) AS messages FROM a GROUP BY date),
sp AS (SELECT CAST(x AS DATE) AS date FROM generate_series(DATE '2026-02-05', DATE '2026-04-05', INTERVAL 1 DAY) t(x)),
dd AS (SELECT sp.date, COALESCE(dau, 0) AS dau, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes,
              COALESCE(messages, 0) AS messages FROM sp LEFT JOIN d ON d.date = sp.date),
l AS (SELECT 'dau' AS metric, date, CAST(dau AS DOUBLE) AS value FROM dd
      UNION ALL SELECT 'views', date, views FROM dd UNION ALL SELECT 'likes', date, likes FROM dd
      UNION ALL SELECT 'ctr', date, likes / NULLIF(views, 0) FROM dd UNION ALL SELECT 'messages', date, messages FROM dd)
SELECT c.metric, c.date, c.value, p.value AS previous_value, (c.value - w.value) / NULLIF(w.value, 0) AS wow_change
FROM l c LEFT JOIN l p ON p.metric = c.metric AND p.date = c.date - 30
LEFT JOIN l w ON w.metric = c.metric AND w.date = c.date - 7
WHERE c.date >= DATE '2026-03-07'
"""

_PEOPLE = f"""
SELECT uid, g.dimension, g.group_value FROM (
  SELECT u.uid, d.* FROM (SELECT DISTINCT user_id AS uid FROM ({_FEED}) UNION SELECT user_id FROM ({_MSG}) UNION SELECT receiver_id FROM ({_MSG})) u
  LEFT JOIN ({DIM_USERS_SQL}) d ON d.user_id = u.uid) p,
UNNEST([{{dimension: 'all', group_value: ''}},
  {{dimension: 'gender', group_value: CASE gender WHEN 1 THEN 'female' WHEN 0 THEN 'male' ELSE 'unknown' END}},
  {{dimension: 'age_group', group_value: CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age <= 40 THEN '25-40'
                                             WHEN age <= 55 THEN '41-55' ELSE '56+' END}},
  {{dimension: 'os', group_value: os}}, {{dimension: 'source', group_value: source}}, {{dimension: 'country', group_value: country}},
  {{dimension: 'city', group_value: city}}]) AS t(g)
"""

# Reference SQL (DuckDB) of all dashboard figures at the default day, from the raw logs.
PRODUCT_DASHBOARD_SQL = f"""
WITH people AS ({_PEOPLE}),
fp AS (SELECT date, user_id AS uid, post_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE action = 'view') AS v, COUNT(*) FILTER (WHERE action = 'like') AS l,
              MIN(time) FILTER (WHERE action = 'view') AS fv, MIN(time) FILTER (WHERE action = 'like') AS fl FROM ({_FEED}) GROUP BY ALL),
fu AS (SELECT date, uid, SUM(v) AS v, SUM(l) AS l, COUNT(*) AS posts,
              SUM(date_diff('second', fv, fl) * n) FILTER (WHERE fl >= fv) / SUM(n) FILTER (WHERE fl >= fv) AS reaction FROM fp GROUP BY ALL),
mu AS (SELECT date, uid, SUM(s) AS s, SUM(1 - s) AS r,
              CASE WHEN SUM(s) > 1 THEN date_diff('second', MIN(time) FILTER (WHERE s = 1), MAX(time) FILTER (WHERE s = 1)) / (SUM(s) - 1) END AS pause
       FROM (SELECT date, user_id AS uid, time, 1 AS s FROM ({_MSG}) UNION ALL SELECT date, receiver_id, time, 0 FROM ({_MSG})) GROUP BY ALL),
seen AS (SELECT 'feed' AS tab, uid, date FROM fu UNION ALL SELECT 'messenger', uid, date FROM mu
         UNION SELECT 'app', uid, date FROM fu UNION SELECT 'app', uid, date FROM mu),
born AS (SELECT tab, uid, MIN(date) AS first FROM seen GROUP BY ALL),
days AS (SELECT UNNEST([DATE '2026-04-05', DATE '2026-03-29']) AS date),
kept AS (SELECT d.date, b.tab, p.dimension, p.group_value, COUNT(*) FILTER (WHERE b.first = d.date) AS fresh,
                COUNT(*) FILTER (WHERE b.first = d.date - 7) AS cohort, COUNT(s.uid) FILTER (WHERE b.first = d.date - 7) AS back
         FROM days d CROSS JOIN born b JOIN people p USING (uid) LEFT JOIN seen s ON s.tab = b.tab AND s.uid = b.uid AND s.date = d.date GROUP BY ALL),
a AS (SELECT date, dimension, group_value, COUNT(*) AS users, COUNT(f.uid) AS feed_users, COUNT(m.uid) AS messenger_users,
             COUNT(*) FILTER (WHERE f.uid IS NOT NULL AND m.uid IS NOT NULL) AS both_users,
             COALESCE(SUM(v), 0) AS views, COALESCE(SUM(l), 0) AS likes, SUM(posts) AS posts, AVG(reaction) AS reaction, AVG(pause) AS pause,
             COALESCE(SUM(s), 0) AS messages, COUNT(*) FILTER (WHERE s > 0) AS senders, COUNT(*) FILTER (WHERE r > 0) AS receivers
      FROM fu f FULL JOIN mu m USING (date, uid) JOIN people USING (uid) WHERE date IN (SELECT date FROM days) GROUP BY ALL),
p AS (SELECT date, COUNT(DISTINCT post_id) AS unique_posts FROM fp GROUP BY ALL),
x AS (SELECT a.*, p.unique_posts, k.tab, k.fresh, k.back / NULLIF(k.cohort, 0) AS retention
      FROM a JOIN p USING (date) JOIN kept k ON k.date = a.date AND k.dimension = a.dimension AND k.group_value IS NOT DISTINCT FROM a.group_value),
l AS (SELECT date, dimension, group_value, tab, UNNEST(CASE tab
  WHEN 'app' THEN [{{m: 'total_users', c: true, v: users::DOUBLE}}, {{m: 'feed_only_users', c: true, v: feed_users - both_users}},
    {{m: 'messenger_only_users', c: true, v: messenger_users - both_users}}, {{m: 'both_services_users', c: true, v: both_users}},
    {{m: 'new_users', c: true, v: fresh}}, {{m: 'retention_7d', c: false, v: retention}}, {{m: 'ctr', c: false, v: likes / NULLIF(views, 0)}},
    {{m: 'messages_per_user', c: false, v: messages / users}}]
  WHEN 'feed' THEN [{{m: 'feed_users', c: true, v: feed_users::DOUBLE}}, {{m: 'new_users', c: true, v: fresh}},
    {{m: 'retention_7d', c: false, v: retention}}, {{m: 'unique_posts', c: true, v: unique_posts}}, {{m: 'views', c: true, v: views}},
    {{m: 'likes', c: true, v: likes}}, {{m: 'ctr', c: false, v: likes / NULLIF(views, 0)}}, {{m: 'likes_per_post', c: false, v: likes / unique_posts}},
    {{m: 'posts_per_user', c: false, v: posts / NULLIF(feed_users, 0)}}, {{m: 'views_per_user', c: false, v: views / NULLIF(feed_users, 0)}},
    {{m: 'likes_per_user', c: false, v: likes / NULLIF(feed_users, 0)}}, {{m: 'avg_view_to_like_seconds', c: false, v: reaction}}]
  ELSE [{{m: 'senders', c: true, v: senders::DOUBLE}}, {{m: 'receivers', c: true, v: receivers}}, {{m: 'new_users', c: true, v: fresh}},
    {{m: 'retention_7d', c: false, v: retention}}, {{m: 'receiver_sender_ratio', c: false, v: receivers / NULLIF(senders, 0)}},
    {{m: 'messages', c: true, v: messages}}, {{m: 'messages_per_sender', c: false, v: messages / NULLIF(senders, 0)}},
    {{m: 'avg_time_between_messages_sent', c: false, v: pause}}] END) AS f,
  CASE tab WHEN 'app' THEN users WHEN 'feed' THEN feed_users ELSE messenger_users END > 0 AS active FROM x),
w AS (SELECT tab, dimension, group_value, f.m AS metric, MAX(f.v) FILTER (WHERE date = DATE '2026-04-05') AS value,
             COALESCE(MAX(f.v) FILTER (WHERE date = DATE '2026-03-29'), CASE WHEN bool_or(f.c) THEN 0 END) AS previous_value
      FROM l GROUP BY ALL HAVING bool_or(active AND date = DATE '2026-04-05'))
SELECT *, (value - previous_value) / NULLIF(previous_value, 0) AS change FROM w
WHERE dimension = 'all' OR metric NOT IN ('unique_posts', 'likes_per_post')
"""
