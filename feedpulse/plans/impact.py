"""Jobs on the impact of single days: campaigns and other events, and drops found by alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_datetime
from feedpulse.operators import activity, impact
from feedpulse.plans.defaults import DROP_END, DROP_START, LOG_END, LOG_START
from feedpulse.session import apply_job_conf
from feedpulse.sources import Tables
from feedpulse.sources.logs import feed_events, sent_messages


def campaign_effect(spark: SparkSession, root: str) -> DataFrame:
    """How calendar events moved the app: each event date against earlier ordinary days of its weekday."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    ud = activity.user_days(feed_events(t.feed, LOG_START, LOG_END), sent_messages(t.messages, LOG_START, LOG_END))
    return impact.event_effect(impact.daily_figures(spark, ud, LOG_START, LOG_END), t.calendar)


def drop_investigation(spark: SparkSession, root: str, start: dt.datetime = DROP_START,
                       end: dt.datetime = DROP_END) -> DataFrame:
    """Whom a drop hit: users per service and profile value against the same hours of earlier days."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    start, end = as_datetime(start), as_datetime(end)
    # A small, fixed settings table.
    rules = {r.metric: r for r in t.alert_rules.where(F.col("metric").isin("users_feed", "users_messenger")).collect()}

    def service(name: str, log: DataFrame, events) -> DataFrame:
        rule = rules[f"users_{name}"]
        rows = events(log, start.date() - dt.timedelta(days=rule.window_size), end.date())
        found = impact.drop_by_group(rows, start, end, rule.window_size, rule.threshold)
        return found.select(F.lit(name).alias("service"), "*")

    return service("feed", t.feed, feed_events).unionByName(service("messenger", t.messages, sent_messages))


# Reference SQL (DuckDB) of both jobs at their defaults.
CAMPAIGN_EFFECT_SQL = """
WITH a AS (SELECT CAST(time AS DATE) AS date, user_id, action = 'view' AS v, action = 'like' AS l, FALSE AS m
           FROM feed_actions WHERE action IN ('view', 'like')
           UNION ALL SELECT CAST(time AS DATE), user_id, FALSE, FALSE, TRUE FROM message_actions WHERE receiver_id IS NOT NULL),
s AS (SELECT * FROM a WHERE date BETWEEN DATE '2026-01-05' AND DATE '2026-04-05'),
born AS (SELECT user_id, MIN(date) AS date FROM s GROUP BY 1),
fresh AS (SELECT date, COUNT(*) AS n, COUNT(*) FILTER (WHERE EXISTS (
              SELECT 1 FROM s WHERE s.user_id = born.user_id AND s.date = born.date + 1)) AS back FROM born GROUP BY 1),
act AS (SELECT date, COUNT(DISTINCT user_id) AS u, COUNT(*) FILTER (WHERE v) AS v, COUNT(*) FILTER (WHERE l) AS l,
               COUNT(*) FILTER (WHERE m) AS m FROM s GROUP BY 1),
d AS (SELECT CAST(x AS DATE) AS date FROM generate_series(DATE '2026-01-05', DATE '2026-04-05', INTERVAL 1 DAY) t(x)),
w AS (SELECT d.date, COALESCE(u, 0) AS u, COALESCE(n, 0) AS n, COALESCE(v, 0) AS v, COALESCE(l, 0) AS l,
             COALESCE(m, 0) AS m, CASE WHEN d.date < DATE '2026-04-05' THEN back / NULLIF(n, 0) END AS r
      FROM d LEFT JOIN act ON act.date = d.date LEFT JOIN fresh ON fresh.date = d.date),
g AS (SELECT date, UNNEST(['total_users', 'new_users', 'day1_retention', 'views', 'likes', 'ctr', 'messages']) AS metric,
             UNNEST([CAST(u AS DOUBLE), n, r, v, l, l / NULLIF(v, 0), m]) AS value FROM w),
b AS (SELECT e.event_id, e.kind, e.title, g.date, g.metric, g.value, MEDIAN(o.value) AS med, COUNT(o.value) AS days
      FROM calendar_events e JOIN g ON g.date BETWEEN e.start_date AND e.end_date
      LEFT JOIN (SELECT * FROM g WHERE NOT EXISTS (
          SELECT 1 FROM calendar_events c WHERE g.date BETWEEN c.start_date AND c.end_date)) o
        ON o.metric = g.metric AND o.date < g.date AND isodow(o.date) = isodow(g.date)
      GROUP BY ALL)
SELECT event_id, kind, title, date, metric, value, med AS baseline_median, days AS baseline_days,
       (value - med) / NULLIF(med, 0) AS change FROM b
"""

_PROFILE_VALUES = """
UNNEST(['all', 'gender', 'age_group', 'os', 'source', 'country', 'city']) AS dimension,
UNNEST(['', CASE gender WHEN 1 THEN 'female' WHEN 0 THEN 'male' ELSE 'unknown' END,
        CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age <= 40 THEN '25-40'
             WHEN age <= 55 THEN '41-55' ELSE '56+' END, os, source, country, city]) AS value
"""

DROP_INVESTIGATION_SQL = f"""
WITH r AS (SELECT 'feed' AS service, CAST(time AS DATE) AS date, user_id, {_PROFILE_VALUES} FROM feed_actions
           WHERE action IN ('view', 'like') AND hour(time) BETWEEN 9 AND 12
           UNION ALL SELECT 'messenger', CAST(time AS DATE), user_id, {_PROFILE_VALUES} FROM message_actions
           WHERE receiver_id IS NOT NULL AND hour(time) BETWEEN 9 AND 12),
c AS (SELECT service, dimension, value, date, COUNT(DISTINCT user_id) AS n FROM r
      WHERE date BETWEEN DATE '2026-02-16' AND DATE '2026-03-18' GROUP BY ALL),
k AS (SELECT DISTINCT service, dimension, value FROM c),
f AS (SELECT k.*, i AS ago, COALESCE(c.n, 0) AS n FROM k CROSS JOIN range(0, 31) t(i)
      LEFT JOIN c ON c.service = k.service AND c.dimension = k.dimension AND c.value IS NOT DISTINCT FROM k.value
        AND c.date = DATE '2026-03-18' - CAST(i AS INTEGER)),
m AS (SELECT *, MEDIAN(n) FILTER (WHERE ago > 0) OVER (PARTITION BY service, dimension, value) AS med FROM f),
s AS (SELECT service, dimension, value, CAST(MAX(n) FILTER (WHERE ago = 0) AS BIGINT) AS users, MAX(med) AS expected,
             1.4826 * MEDIAN(ABS(n - med)) FILTER (WHERE ago > 0) AS mad FROM m GROUP BY ALL),
b AS (SELECT s.*, expected - threshold * mad AS lo, expected + threshold * mad AS hi, expected - users AS lost,
             MAX(expected - users) FILTER (WHERE dimension = 'all') OVER (PARTITION BY service) AS total
      FROM s JOIN alert_rules a ON a.metric = 'users_' || service)
SELECT service, dimension, value, users, expected, lo AS lower_bound, hi AS upper_bound,
       CASE WHEN users < lo THEN 'below' WHEN users > hi THEN 'above' ELSE 'normal' END AS status, lost AS lost_users,
       CASE WHEN total > 0 THEN lost / total END AS loss_share FROM b
"""
