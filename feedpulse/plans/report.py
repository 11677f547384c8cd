"""Daily report jobs: each reads the logs under ``root`` and returns one section.

The sections share one user-day table (both logs reduced per date and user).
A single section plans it from the logs; the composed report writes the
whole-log table once to the shared folder and derives every user-day section
from it, so the logs are aggregated once per report instead of once per section.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date
from feedpulse.operators import activity, report
from feedpulse.plans.defaults import AS_OF, LOG_START
from feedpulse.session import apply_job_conf, run_dir
from feedpulse.sources import Tables
from feedpulse.sources.logs import feed_events, sent_messages
from feedpulse.sources.sinks import export_csv, write_and_read


def _user_days(t: Tables, start: dt.date | None, end: dt.date) -> DataFrame:
    return activity.user_days(feed_events(t.feed, start, end), sent_messages(t.messages, start, end))


def dau(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily active users of the last 14 days by service mix, with week status."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    return report.dau(spark, _user_days(t, as_of - dt.timedelta(days=13), as_of), as_of)


def new_users(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """First-time users of the app, feed and messenger over the last 14 days."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    return report.new_users(spark, _user_days(Tables(spark, root), LOG_START, as_of), as_of)


def daily_activity(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily views, likes, CTR and messages over the last 14 days."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    return report.daily_activity(spark, _user_days(t, as_of - dt.timedelta(days=13), as_of), as_of)


def retention_counts(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Users of the eight recent daily cohorts active on lifetime days 0..7."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    return report.retention_counts(_user_days(Tables(spark, root), LOG_START, as_of), as_of)


def returning_share(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of the day's active users also active in the seven days before."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    return report.returning_share(_user_days(t, as_of - dt.timedelta(days=7), as_of), as_of)


def feed_per_user(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily per-user means of posts, views, likes and personal CTR."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    return report.feed_per_user(spark, feed_events(t.feed, as_of - dt.timedelta(days=13), as_of), as_of)


def messenger_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily senders, receivers, their ratio and messages per sender."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    return report.messenger_summary(
        spark, sent_messages(t.messages, as_of - dt.timedelta(days=13), as_of), as_of)


def _user_day_sources(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    return report.user_day_sources(feed_events(t.feed, start, end), sent_messages(t.messages, start, end))


def dau_by_source(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily active users of the last week by traffic source and service mix."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    return report.dau_by_source(_user_day_sources(t, as_of - dt.timedelta(days=6), as_of), as_of)


def source_mix(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """On as_of: each source's share of active users and its service mix."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    return report.source_mix(_user_day_sources(Tables(spark, root), as_of, as_of), as_of)


def _report_dailies(spark: SparkSession, t: Tables, as_of: dt.date,
                    ud_all: DataFrame | None = None) -> list[DataFrame]:
    start = as_of - dt.timedelta(days=13)
    if ud_all is None:
        ud, ud_all = _user_days(t, start, as_of), _user_days(t, LOG_START, as_of)
    else:
        # User-days are per date, so the last 14 days are a slice of the whole table.
        ud = ud_all.where(F.col("date") >= F.lit(start))
    dau_t = report.dau(spark, ud, as_of, with_status=False)
    new_t = report.new_users(spark, ud_all, as_of).select(
        "date", "new_app_users", "new_feed_users", "new_messenger_users")
    act_t = report.daily_activity(spark, ud, as_of).select("date", "views", "likes", "ctr", "messages")
    fpu_t = report.feed_per_user(spark, feed_events(t.feed, start, as_of), as_of).drop("week_status")
    msg_t = report.messenger_summary(spark, sent_messages(t.messages, start, as_of), as_of).select(
        "date", "senders", "receivers", "messages_per_sender")
    return [dau_t, new_t, act_t, fpu_t, msg_t]


def week_over_week(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each report metric on as_of, a week earlier, and the relative change."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    return report.week_over_week(_report_dailies(spark, Tables(spark, root), as_of), as_of)


def period_overlay(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """This week's daily users beside last week's, shifted to overlay."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    daily = report.dau(spark, _user_days(t, as_of - dt.timedelta(days=13), as_of), as_of, with_status=False)
    return report.period_overlay(daily, as_of)


def retention_summary(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Retention shares of the eight recent cohorts with day-7 mean, best, worst and spread."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    counts = report.retention_counts(_user_days(Tables(spark, root), LOG_START, as_of), as_of)
    return report.retention_summary(counts)


def export_dau_csv(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """Write the last 14 days of daily active users as one UTF-8 CSV with a header.

    The 14-row result goes through one task on purpose: the file is a single
    attachment. Returns the rows read back from the written file.
    """
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    daily = report.dau(spark, _user_days(t, as_of - dt.timedelta(days=13), as_of), as_of, with_status=False)
    return export_csv(daily, out_dir or run_dir(spark, "dau_csv"), order_by=("date",))


# Reference SQL (DuckDB) for the report sections at the default as_of, over
# views named after the tables.
_FEED_ACTIVE = ("SELECT user_id, CAST(time AS DATE) AS date, action, post_id, source, time FROM feed_actions "
                "WHERE action IN ('view', 'like') AND time IS NOT NULL")
_MSG_ACTIVE = ("SELECT user_id, receiver_id, CAST(time AS DATE) AS date, source, time FROM message_actions "
               "WHERE receiver_id IS NOT NULL AND time IS NOT NULL")

DAILY_ACTIVE_USERS_SQL = f"""
WITH f AS (SELECT DISTINCT user_id, date FROM ({_FEED_ACTIVE})
           WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-04-05'),
m AS (SELECT DISTINCT user_id, date FROM ({_MSG_ACTIVE})
      WHERE date BETWEEN DATE '2026-03-23' AND DATE '2026-04-05'),
u AS (SELECT COALESCE(f.user_id, m.user_id) AS user_id, COALESCE(f.date, m.date) AS date,
             f.user_id IS NOT NULL AS is_feed, m.user_id IS NOT NULL AS is_msg
      FROM f FULL JOIN m ON f.user_id = m.user_id AND f.date = m.date),
spine AS (SELECT CAST(d AS DATE) AS date
          FROM generate_series(DATE '2026-03-23', DATE '2026-04-05', INTERVAL 1 DAY) t(d))
SELECT s.date,
       CAST(COUNT(u.user_id) AS BIGINT) AS total_users,
       CAST(COUNT(*) FILTER (WHERE is_feed AND NOT is_msg) AS BIGINT) AS feed_only_users,
       CAST(COUNT(*) FILTER (WHERE is_msg AND NOT is_feed) AS BIGINT) AS messenger_only_users,
       CAST(COUNT(*) FILTER (WHERE is_feed AND is_msg) AS BIGINT) AS both_services_users,
       CASE WHEN s.date >= DATE '2026-03-30' THEN 'current' ELSE 'previous' END AS week_status
FROM spine s LEFT JOIN u ON u.date = s.date
GROUP BY s.date
"""

NEW_USERS_SQL = f"""
WITH f AS (SELECT user_id, MIN(date) AS ff FROM ({_FEED_ACTIVE}) WHERE date BETWEEN DATE '2026-01-05' AND DATE '2026-04-05' GROUP BY user_id),
m AS (SELECT user_id, MIN(date) AS fm FROM ({_MSG_ACTIVE}) WHERE date BETWEEN DATE '2026-01-05' AND DATE '2026-04-05' GROUP BY user_id),
firsts AS (SELECT COALESCE(f.user_id, m.user_id) AS user_id, ff, fm, LEAST(ff, fm) AS fa
           FROM f FULL JOIN m ON f.user_id = m.user_id),
both_days AS (SELECT date, COUNT(*) AS n FROM (
      SELECT DISTINCT user_id, date FROM ({_FEED_ACTIVE})
      INTERSECT SELECT DISTINCT user_id, date FROM ({_MSG_ACTIVE})) GROUP BY date),
spine AS (SELECT CAST(d AS DATE) AS date
          FROM generate_series(DATE '2026-03-23', DATE '2026-04-05', INTERVAL 1 DAY) t(d))
SELECT s.date,
       CAST((SELECT COUNT(*) FROM firsts WHERE fa = s.date) AS BIGINT) AS new_app_users,
       CAST((SELECT COUNT(*) FROM firsts WHERE ff = s.date) AS BIGINT) AS new_feed_users,
       CAST((SELECT COUNT(*) FROM firsts WHERE fm = s.date) AS BIGINT) AS new_messenger_users,
       CAST(COALESCE((SELECT n FROM both_days b WHERE b.date = s.date), 0) AS BIGINT) AS both_first_users,
       CAST((SELECT COUNT(*) FROM firsts WHERE ff = s.date AND fm = s.date) AS BIGINT) AS both_first_time_users,
       CASE WHEN s.date >= DATE '2026-03-30' THEN 'current' ELSE 'previous' END AS week_status
FROM spine s
"""

DAILY_ACTIVITY_SQL = f"""
WITH f AS (SELECT date, COUNT(*) FILTER (WHERE action = 'view') AS views,
                  COUNT(*) FILTER (WHERE action = 'like') AS likes
           FROM ({_FEED_ACTIVE}) GROUP BY date),
m AS (SELECT date, COUNT(*) AS messages FROM ({_MSG_ACTIVE}) GROUP BY date),
spine AS (SELECT CAST(d AS DATE) AS date
          FROM generate_series(DATE '2026-03-23', DATE '2026-04-05', INTERVAL 1 DAY) t(d))
SELECT s.date, CAST(COALESCE(views, 0) AS BIGINT) AS views, CAST(COALESCE(likes, 0) AS BIGINT) AS likes,
       CASE WHEN COALESCE(views, 0) = 0 THEN 0.0 ELSE likes / views END AS ctr,
       CAST(COALESCE(messages, 0) AS BIGINT) AS messages,
       CASE WHEN s.date >= DATE '2026-03-30' THEN 'current' ELSE 'previous' END AS week_status
FROM spine s LEFT JOIN f ON f.date = s.date LEFT JOIN m ON m.date = s.date
"""

RETENTION_COUNTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, date FROM (
             SELECT user_id, date FROM ({_FEED_ACTIVE}) UNION ALL SELECT user_id, date FROM ({_MSG_ACTIVE}))
           WHERE date BETWEEN DATE '2026-01-05' AND DATE '2026-04-05'),
c AS (SELECT user_id, MIN(date) AS cohort_date FROM a GROUP BY user_id)
SELECT c.cohort_date, CAST(a.date - c.cohort_date AS INTEGER) AS lifetime, CAST(COUNT(*) AS BIGINT) AS users
FROM a JOIN c USING (user_id)
WHERE c.cohort_date BETWEEN DATE '2026-03-22' AND DATE '2026-03-29' AND a.date - c.cohort_date BETWEEN 0 AND 7
GROUP BY 1, 2
"""

RETURNING_SHARE_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, date FROM (
             SELECT user_id, date FROM ({_FEED_ACTIVE}) UNION ALL SELECT user_id, date FROM ({_MSG_ACTIVE}))),
u AS (SELECT user_id, BOOL_OR(date = DATE '2026-04-05') AS today,
             BOOL_OR(date BETWEEN DATE '2026-03-29' AND DATE '2026-04-04') AS before
      FROM a GROUP BY user_id)
SELECT DATE '2026-04-05' AS date, CAST(COUNT(*) FILTER (WHERE today) AS BIGINT) AS active_users,
       CAST(COUNT(*) FILTER (WHERE today AND before) AS BIGINT) AS returning_users,
       CAST(COUNT(*) FILTER (WHERE today AND before) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE today), 0) AS returning_share
FROM u
"""

FEED_PER_USER_SQL = f"""
WITH u AS (SELECT date, user_id, COUNT(DISTINCT post_id) AS posts,
                  COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes
           FROM ({_FEED_ACTIVE}) GROUP BY date, user_id),
d AS (SELECT date, AVG(posts) AS p, AVG(views) AS v, AVG(likes) AS l,
             AVG(CASE WHEN views = 0 THEN 0.0 ELSE likes / views END) AS c FROM u GROUP BY date),
spine AS (SELECT CAST(x AS DATE) AS date
          FROM generate_series(DATE '2026-03-23', DATE '2026-04-05', INTERVAL 1 DAY) t(x))
SELECT s.date, COALESCE(p, 0.0) AS avg_posts, COALESCE(v, 0.0) AS avg_views, COALESCE(l, 0.0) AS avg_likes,
       COALESCE(c, 0.0) AS avg_ctr,
       CASE WHEN s.date >= DATE '2026-03-30' THEN 'current' ELSE 'previous' END AS week_status
FROM spine s LEFT JOIN d ON d.date = s.date
"""

MESSENGER_SUMMARY_SQL = f"""
WITH d AS (SELECT date, COUNT(DISTINCT user_id) AS senders, COUNT(DISTINCT receiver_id) AS receivers,
                  COUNT(*) AS messages FROM ({_MSG_ACTIVE}) GROUP BY date),
spine AS (SELECT CAST(x AS DATE) AS date
          FROM generate_series(DATE '2026-03-23', DATE '2026-04-05', INTERVAL 1 DAY) t(x))
SELECT s.date, CAST(COALESCE(senders, 0) AS BIGINT) AS senders, CAST(COALESCE(receivers, 0) AS BIGINT) AS receivers,
       CAST(COALESCE(messages, 0) AS BIGINT) AS messages,
       CASE WHEN COALESCE(receivers, 0) = 0 THEN 0.0 ELSE senders / receivers END AS sender_to_receiver_ratio,
       CASE WHEN COALESCE(senders, 0) = 0 THEN 0.0 ELSE messages / senders END AS messages_per_sender,
       CASE WHEN s.date >= DATE '2026-03-30' THEN 'current' ELSE 'previous' END AS week_status
FROM spine s LEFT JOIN d ON d.date = s.date
"""

DAU_BY_SOURCE_SQL = f"""
WITH r AS (SELECT date, user_id, time, source, 1 AS f, 0 AS m FROM ({_FEED_ACTIVE})
           UNION ALL SELECT date, user_id, time, source, 0, 1 FROM ({_MSG_ACTIVE})),
u AS (SELECT date, user_id, ARG_MIN(source, (time, source)) AS source, MAX(f) = 1 AS is_feed, MAX(m) = 1 AS is_msg
      FROM r WHERE date BETWEEN DATE '2026-03-30' AND DATE '2026-04-05' GROUP BY date, user_id),
d AS (SELECT date, source, COUNT(*) AS t, COUNT(*) FILTER (WHERE is_feed AND NOT is_msg) AS fo,
             COUNT(*) FILTER (WHERE is_msg AND NOT is_feed) AS mo, COUNT(*) FILTER (WHERE is_feed AND is_msg) AS b
      FROM u GROUP BY date, source),
g AS (SELECT CAST(x AS DATE) AS date, s.source
      FROM generate_series(DATE '2026-03-30', DATE '2026-04-05', INTERVAL 1 DAY) t(x),
           (SELECT DISTINCT source FROM d) s)
SELECT g.date, g.source, CAST(COALESCE(t, 0) AS BIGINT) AS total_users, CAST(COALESCE(fo, 0) AS BIGINT) AS feed_only_users,
       CAST(COALESCE(mo, 0) AS BIGINT) AS messenger_only_users, CAST(COALESCE(b, 0) AS BIGINT) AS both_services_users
FROM g LEFT JOIN d ON d.date = g.date AND d.source IS NOT DISTINCT FROM g.source
"""

SOURCE_MIX_SQL = f"""
WITH r AS (SELECT date, user_id, time, source, 1 AS f, 0 AS m FROM ({_FEED_ACTIVE})
           UNION ALL SELECT date, user_id, time, source, 0, 1 FROM ({_MSG_ACTIVE})),
u AS (SELECT user_id, ARG_MIN(source, (time, source)) AS source, MAX(f) = 1 AS is_feed, MAX(m) = 1 AS is_msg
      FROM r WHERE date = DATE '2026-04-05' GROUP BY user_id),
d AS (SELECT source, COUNT(*) AS users, COUNT(*) FILTER (WHERE is_feed AND NOT is_msg) AS fo,
             COUNT(*) FILTER (WHERE is_msg AND NOT is_feed) AS mo, COUNT(*) FILTER (WHERE is_feed AND is_msg) AS b
      FROM u GROUP BY source)
SELECT source, CAST(users AS BIGINT) AS users, users / SUM(users) OVER () AS share_of_dau,
       fo / users AS feed_only_share, mo / users AS messenger_only_share, b / users AS both_share
FROM d
"""

EXPORT_DAU_CSV_SQL = """
SELECT date, total_users, feed_only_users, messenger_only_users, both_services_users
FROM (""" + DAILY_ACTIVE_USERS_SQL + """)
"""


def daily_app_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The daily app report as rows of section, metric, value, change, direction and text."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    ud_all = write_and_read(_user_days(t, LOG_START, as_of), run_dir(spark, "report_user_days"))
    wow = report.week_over_week(_report_dailies(spark, t, as_of, ud_all), as_of)
    retention = report.retention_summary(report.retention_counts(ud_all, as_of))
    mix = report.source_mix(_user_day_sources(t, as_of, as_of), as_of)
    returning = report.returning_share(ud_all, as_of)
    return report.daily_report(wow, retention, mix, returning)


_ACTIVE_DAYS = f"""SELECT DISTINCT user_id, date FROM (
  SELECT user_id, date FROM ({_FEED_ACTIVE}) UNION ALL SELECT user_id, date FROM ({_MSG_ACTIVE}))"""

PERIOD_OVERLAY_SQL = f"""
WITH a AS ({_ACTIVE_DAYS}),
d AS (SELECT CAST(x AS DATE) AS date FROM generate_series(DATE '2026-03-23', DATE '2026-04-05', INTERVAL 1 DAY) t(x)),
v AS (SELECT d.date, CAST(COUNT(a.user_id) AS BIGINT) AS value FROM d LEFT JOIN a ON a.date = d.date GROUP BY d.date)
SELECT date, 'current' AS period, value, date IN (DATE '2026-03-30', DATE '2026-04-05') AS is_label
FROM v WHERE date >= DATE '2026-03-30'
UNION ALL
SELECT date + 7, 'previous', value, FALSE FROM v WHERE date <= DATE '2026-03-29'
"""

RETENTION_SUMMARY_SQL = f"""
WITH c AS ({RETENTION_COUNTS_SQL}),
m AS (SELECT cohort_date, SUM(users) FILTER (WHERE lifetime = 0) AS d0,
             {", ".join(f"COALESCE(SUM(users) FILTER (WHERE lifetime = {k}), 0) / SUM(users) FILTER (WHERE lifetime = 0) AS d{k}" for k in range(1, 8))}
      FROM c GROUP BY cohort_date),
s AS (SELECT AVG(d7) AS mean7, MAX(d7) AS best, MIN(d7) AS worst,
             ARG_MIN(cohort_date, (-d7, cohort_date)) AS best_c, ARG_MIN(cohort_date, (d7, cohort_date)) AS worst_c FROM m)
SELECT cohort_date, CAST(d0 AS BIGINT) AS day0_users, d1, d2, d3, d4, d5, d6, d7, mean7 AS day7_mean,
       cohort_date = best_c AS is_best, cohort_date = worst_c AS is_worst, (best - worst) * 100 AS spread_points
FROM m, s
"""


def _wow_sql() -> str:
    metrics = {
        DAILY_ACTIVE_USERS_SQL: ["total_users", "feed_only_users", "messenger_only_users", "both_services_users"],
        NEW_USERS_SQL: ["new_app_users", "new_feed_users", "new_messenger_users"],
        DAILY_ACTIVITY_SQL: ["views", "likes", "ctr", "messages"],
        FEED_PER_USER_SQL: ["avg_posts", "avg_views", "avg_likes", "avg_ctr"],
        MESSENGER_SUMMARY_SQL: ["senders", "receivers", "messages_per_sender"],
    }
    parts = []
    for sql, cols in metrics.items():
        for c in cols:
            parts.append(f"SELECT '{c}' AS metric, date, CAST({c} AS DOUBLE) AS value FROM ({sql})")
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH l AS ({union})
SELECT metric, MAX(value) FILTER (WHERE date = DATE '2026-04-05') AS current,
       MAX(value) FILTER (WHERE date = DATE '2026-03-29') AS previous,
       (MAX(value) FILTER (WHERE date = DATE '2026-04-05') - MAX(value) FILTER (WHERE date = DATE '2026-03-29'))
         / NULLIF(MAX(value) FILTER (WHERE date = DATE '2026-03-29'), 0) AS change
FROM l GROUP BY metric
"""


WEEK_OVER_WEEK_SQL = _wow_sql()
