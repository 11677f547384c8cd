"""Cohort and lifecycle jobs over the feed and messenger logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import as_date, as_datetime, ts_ntz
from feedpulse.operators import activity, cohorts, lifecycle
from feedpulse.plans.defaults import AS_OF, AUDIENCE_SOURCE, LOG_END, LOG_START, TARGET_COHORT
from feedpulse.session import apply_job_conf
from feedpulse.sources import Tables
from feedpulse.sources.logs import feed_events, is_valid_feed, is_valid_message, sent_messages


def _audience(source: str):
    return F.col("source") == F.lit(source)


def first_touch(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first date and source in the feed and in the messenger."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    return cohorts.first_touch(feed_events(t.feed, LOG_START, None), sent_messages(t.messages, LOG_START, None))


def service_activity(spark: SparkSession, root: str, start: dt.date = LOG_START,
                     end: dt.date = LOG_END) -> DataFrame:
    """Distinct (user, date, service) rows."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    return activity.service_activity(feed_events(t.feed, as_date(start), as_date(end)),
                                     sent_messages(t.messages, as_date(start), as_date(end)))


def audience_profile(spark: SparkSession, root: str, day: dt.date = TARGET_COHORT,
                     source: str = AUDIENCE_SOURCE) -> DataFrame:
    """One day's feed rows of an audience with gender label and age band."""
    apply_job_conf(spark)
    day = as_date(day)
    return cohorts.audience_profile(feed_events(Tables(spark, root).feed, day, day), day, _audience(source))


def _aud(t: Tables, source: str, as_of: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    feed_ev = feed_events(t.feed, LOG_START, as_of)
    return feed_ev, cohorts.audience_user_days(feed_ev, _audience(source))


def first_day_user_metrics(spark: SparkSession, root: str, target: dt.date = TARGET_COHORT,
                           source: str = AUDIENCE_SOURCE) -> DataFrame:
    """Per user of the target cohort: first-day posts, views, likes and CTR."""
    apply_job_conf(spark)
    target = as_date(target)
    feed_ev = feed_events(Tables(spark, root).feed, LOG_START, target)
    return cohorts.first_day_user_metrics(feed_ev, _audience(source), target)


def first_day_comparison(spark: SparkSession, root: str, target: dt.date = TARGET_COHORT,
                         source: str = AUDIENCE_SOURCE) -> DataFrame:
    """Target cohort's first day against the median of earlier same-weekday cohorts."""
    apply_job_conf(spark)
    feed_ev, aud = _aud(Tables(spark, root), source)
    return cohorts.first_day_comparison(feed_ev, aud, as_date(target))


def cohort_matrix(spark: SparkSession, root: str, target: dt.date = TARGET_COHORT, as_of: dt.date = AS_OF,
                  source: str = AUDIENCE_SOURCE) -> DataFrame:
    """Cohort x lifetime matrix of an audience."""
    apply_job_conf(spark)
    _, aud = _aud(Tables(spark, root), source, as_date(as_of))
    return cohorts.cohort_matrix(aud, as_date(target), as_date(as_of))


def cohort_comparison(spark: SparkSession, root: str, target: dt.date = TARGET_COHORT, as_of: dt.date = AS_OF,
                      source: str = AUDIENCE_SOURCE) -> DataFrame:
    """Per lifetime, the target cohort's measures against baseline medians."""
    apply_job_conf(spark)
    _, aud = _aud(Tables(spark, root), source, as_date(as_of))
    matrix = cohorts.cohort_matrix(aud, as_date(target), as_date(as_of))
    return cohorts.cohort_comparison(matrix, as_date(target), as_date(as_of))


def rolling_retention(spark: SparkSession, root: str, target: dt.date = TARGET_COHORT, horizon: int = 14,
                      source: str = AUDIENCE_SOURCE) -> DataFrame:
    """Share of a cohort still active on or after each of its first days."""
    apply_job_conf(spark)
    _, aud = _aud(Tables(spark, root), source)
    return cohorts.rolling_retention(aud, as_date(target), horizon)


def segment_retention(spark: SparkSession, root: str, target: dt.date = TARGET_COHORT, as_of: dt.date = AS_OF,
                      source: str = AUDIENCE_SOURCE) -> DataFrame:
    """Retention by gender, OS, top-3 country and top-3 city, target against baseline."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    feed_ev, aud = _aud(t, source, as_date(as_of))
    return cohorts.segment_retention(feed_ev, t.feed, aud, as_date(target), as_date(as_of))


def user_activity_hourly(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2026, 3, 17),
                         end: dt.datetime = dt.datetime(2026, 3, 19)) -> DataFrame:
    """Per user and hour in [start, end): segment, profile and activity."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    span = (F.col("time") >= ts_ntz(as_datetime(start))) & (F.col("time") < ts_ntz(as_datetime(end)))
    feed_ev = t.feed.where(is_valid_feed() & span)
    msg_ev = t.messages.where(is_valid_message() & span)
    return lifecycle.user_activity_hourly(feed_ev, msg_ev)


def weekly_flow(spark: SparkSession, root: str, start: dt.date = LOG_START, end: dt.date = LOG_END) -> DataFrame:
    """New, retained and gone feed users per Monday week."""
    apply_job_conf(spark)
    weeks = lifecycle.user_weeks(feed_events(Tables(spark, root).feed, as_date(start), as_date(end)))
    return lifecycle.weekly_flow(weeks)


def weekly_lifecycle(spark: SparkSession, root: str, start: dt.date = LOG_START,
                     end: dt.date = LOG_END) -> DataFrame:
    """New, retained and gone users per week for five audiences."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    fw = lifecycle.user_weeks(feed_events(t.feed, as_date(start), as_date(end)))
    mw = lifecycle.user_weeks(sent_messages(t.messages, as_date(start), as_date(end)))
    return lifecycle.weekly_lifecycle(fw, mw)


# Reference SQL (DuckDB) at the default parameters.
_FEED = ("SELECT user_id, post_id, action, time, CAST(time AS DATE) AS date, gender, age, os, source, country, city "
         "FROM feed_actions WHERE action IN ('view', 'like') AND time >= TIMESTAMP '2026-01-05'")
_MSG = ("SELECT user_id, receiver_id, time, CAST(time AS DATE) AS date, source FROM message_actions "
        "WHERE receiver_id IS NOT NULL AND time >= TIMESTAMP '2026-01-05'")

FIRST_TOUCH_SQL = f"""
SELECT user_id, service, CAST(MIN(time) AS DATE) AS first_date,
       ARG_MIN(source, (time, source IS NULL, source)) AS source
FROM (SELECT user_id, time, source, 'feed' AS service FROM ({_FEED})
      UNION ALL SELECT user_id, time, source, 'messenger' FROM ({_MSG}))
GROUP BY user_id, service
"""

SERVICE_ACTIVITY_SQL = f"""
SELECT DISTINCT user_id, date, 'feed' AS service FROM ({_FEED}) WHERE date <= DATE '2026-04-05'
UNION SELECT DISTINCT user_id, date, 'messenger' FROM ({_MSG}) WHERE date <= DATE '2026-04-05'
"""

AUDIENCE_PROFILE_SQL = f"""
SELECT user_id, post_id, action, time,
       CASE WHEN gender = 1 THEN 'female' WHEN gender = 0 THEN 'male' ELSE 'unknown' END AS gender_label,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age <= 40 THEN '25-40'
            WHEN age <= 55 THEN '41-55' ELSE '56+' END AS age_band, os, country, city
FROM ({_FEED}) WHERE date = DATE '2026-03-13' AND source = 'ads'
"""

_COHORT = f"""
c AS (SELECT user_id, MIN(date) AS cohort_date FROM ({_FEED}) WHERE source = 'ads' GROUP BY user_id),
ud AS (SELECT user_id, date, COUNT(DISTINCT post_id) AS posts, COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(*) FILTER (WHERE action = 'like') AS likes FROM ({_FEED}) GROUP BY user_id, date)
"""

FIRST_DAY_USER_METRICS_SQL = f"""
WITH {_COHORT}
SELECT ud.user_id, CAST(posts AS BIGINT) AS posts, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       likes / NULLIF(views, 0) AS ctr
FROM ud JOIN c ON c.user_id = ud.user_id AND c.cohort_date = ud.date WHERE c.cohort_date = DATE '2026-03-13'
"""

COHORT_MATRIX_SQL = f"""
WITH {_COHORT},
cells AS (SELECT c.cohort_date, CAST(ud.date - c.cohort_date AS INTEGER) AS lifetime, COUNT(*) AS users,
                 SUM(views) AS views, SUM(likes) AS likes
          FROM ud JOIN c USING (user_id)
          WHERE ud.date - c.cohort_date BETWEEN 0 AND LEAST(DATE '2026-04-05' - c.cohort_date, 23)
            AND ud.date <= DATE '2026-04-05'
          GROUP BY 1, 2),
sizes AS (SELECT cohort_date, users AS members FROM cells WHERE lifetime = 0)
SELECT cohort_date, lifetime, CAST(users AS BIGINT) AS users, CAST(views AS BIGINT) AS views,
       CAST(likes AS BIGINT) AS likes, likes / NULLIF(views, 0) AS ctr, views / users AS views_per_user,
       likes / users AS likes_per_user, views / members AS views_per_member, likes / members AS likes_per_member,
       users / members AS retention
FROM cells JOIN sizes USING (cohort_date)
"""

WEEKLY_FLOW_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM ({_FEED})
           WHERE date <= DATE '2026-04-05'),
weeks AS (SELECT DISTINCT week FROM w)
SELECT weeks.week,
       CAST((SELECT COUNT(*) FROM w a WHERE a.week = weeks.week AND NOT EXISTS
             (SELECT 1 FROM w b WHERE b.user_id = a.user_id AND b.week = a.week - INTERVAL 7 DAY)) AS BIGINT) AS new_users,
       CAST((SELECT COUNT(*) FROM w a WHERE a.week = weeks.week AND EXISTS
             (SELECT 1 FROM w b WHERE b.user_id = a.user_id AND b.week = a.week - INTERVAL 7 DAY)) AS BIGINT) AS retained_users,
       CAST(-(SELECT COUNT(*) FROM w a WHERE a.week = weeks.week - INTERVAL 7 DAY AND NOT EXISTS
             (SELECT 1 FROM w b WHERE b.user_id = a.user_id AND b.week = weeks.week)) AS BIGINT) AS gone_users
FROM weeks
"""

_ACT = ("SELECT user_id, CAST(time AS DATE) AS date FROM feed_actions WHERE action IN ('view', 'like') "
        "AND time >= TIMESTAMP '2026-01-05' AND time < TIMESTAMP '2026-04-06'")
_SENT = ("SELECT user_id, CAST(time AS DATE) AS date FROM message_actions WHERE receiver_id IS NOT NULL "
         "AND time >= TIMESTAMP '2026-01-05' AND time < TIMESTAMP '2026-04-06'")

WEEKLY_LIFECYCLE_SQL = f"""
WITH fw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM ({_ACT})),
mw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM ({_SENT})),
uw AS (SELECT COALESCE(fw.user_id, mw.user_id) AS user_id, COALESCE(fw.week, mw.week) AS week,
              fw.user_id IS NOT NULL AS f, mw.user_id IS NOT NULL AS m
       FROM fw FULL JOIN mw ON fw.user_id = mw.user_id AND fw.week = mw.week),
mem AS (SELECT user_id, week, 'feed' AS audience FROM uw WHERE f
        UNION ALL SELECT user_id, week, 'messenger' FROM uw WHERE m
        UNION ALL SELECT user_id, week, 'both' FROM uw WHERE f AND m
        UNION ALL SELECT user_id, week, 'feed_only' FROM uw WHERE f AND NOT m
        UNION ALL SELECT user_id, week, 'messenger_only' FROM uw WHERE m AND NOT f),
fl AS (SELECT *, week = MIN(week) OVER (PARTITION BY audience, user_id) AS is_new FROM mem),
wk AS (SELECT audience, week, COUNT(*) AS members, COUNT(*) FILTER (WHERE is_new) AS new_users FROM fl GROUP BY 1, 2),
cum AS (SELECT *, COALESCE(SUM(new_users) OVER (PARTITION BY audience ORDER BY week
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM wk)
SELECT audience, week, CAST(new_users AS BIGINT) AS new_users, CAST(members - new_users AS BIGINT) AS retained_users,
       CAST(CASE WHEN earlier = 0 THEN 0 ELSE -(earlier - (members - new_users)) END AS BIGINT) AS gone_users
FROM cum
"""

USER_ACTIVITY_HOURLY_SQL = """
WITH f AS (SELECT * FROM feed_actions WHERE action IN ('view', 'like') AND time >= TIMESTAMP '2026-03-17'
           AND time < TIMESTAMP '2026-03-19'),
m AS (SELECT * FROM message_actions WHERE receiver_id IS NOT NULL AND time >= TIMESTAMP '2026-03-17'
      AND time < TIMESTAMP '2026-03-19'),
fr AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, date_trunc('hour', time) ORDER BY time, gender DESC NULLS LAST,
              age DESC NULLS LAST, os DESC NULLS LAST, source DESC NULLS LAST, country DESC NULLS LAST,
              city DESC NULLS LAST) AS rn FROM f),
mr AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, date_trunc('hour', time) ORDER BY time, gender DESC NULLS LAST,
              age DESC NULLS LAST, os DESC NULLS LAST, source DESC NULLS LAST, country DESC NULLS LAST,
              city DESC NULLS LAST) AS rn FROM m),
fa AS (SELECT user_id, date_trunc('hour', time) AS hour, COUNT(DISTINCT post_id) AS posts,
              COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes
       FROM f GROUP BY 1, 2),
ma AS (SELECT user_id, date_trunc('hour', time) AS hour, COUNT(*) AS messages, COUNT(DISTINCT receiver_id) AS receivers
       FROM m GROUP BY 1, 2),
fp AS (SELECT user_id, date_trunc('hour', time) AS hour, gender, age, os, source, country, city FROM fr WHERE rn = 1),
mp AS (SELECT user_id, date_trunc('hour', time) AS hour, gender, age, os, source, country, city FROM mr WHERE rn = 1)
SELECT COALESCE(fa.user_id, ma.user_id) AS user_id, COALESCE(fa.hour, ma.hour) AS hour,
       CASE WHEN fa.user_id IS NOT NULL AND ma.user_id IS NOT NULL THEN 'both' WHEN fa.user_id IS NOT NULL THEN 'feed'
            ELSE 'messenger' END AS segment,
       CASE WHEN fa.user_id IS NOT NULL THEN fp.gender ELSE mp.gender END AS gender,
       CASE WHEN fa.user_id IS NOT NULL THEN fp.age ELSE mp.age END AS age,
       CASE WHEN fa.user_id IS NOT NULL THEN fp.os ELSE mp.os END AS os,
       CASE WHEN fa.user_id IS NOT NULL THEN fp.source ELSE mp.source END AS source,
       CASE WHEN fa.user_id IS NOT NULL THEN fp.country ELSE mp.country END AS country,
       CASE WHEN fa.user_id IS NOT NULL THEN fp.city ELSE mp.city END AS city,
       CAST(COALESCE(posts, 0) AS BIGINT) AS posts, CAST(COALESCE(views, 0) AS BIGINT) AS views,
       CAST(COALESCE(likes, 0) AS BIGINT) AS likes, likes / NULLIF(views, 0) AS ctr,
       CAST(COALESCE(messages, 0) AS BIGINT) AS messages, CAST(COALESCE(receivers, 0) AS BIGINT) AS receivers
FROM fa FULL JOIN ma ON fa.user_id = ma.user_id AND fa.hour = ma.hour
LEFT JOIN fp ON fp.user_id = fa.user_id AND fp.hour = fa.hour
LEFT JOIN mp ON mp.user_id = ma.user_id AND mp.hour = ma.hour
"""

ROLLING_RETENTION_SQL = f"""
WITH {_COHORT},
tgt AS (SELECT * FROM c WHERE cohort_date = DATE '2026-03-13'
        OR (cohort_date < DATE '2026-03-13' AND dayofweek(cohort_date) = dayofweek(DATE '2026-03-13'))),
last AS (SELECT tgt.cohort_date, tgt.user_id, MAX(ud.date - tgt.cohort_date) AS last
         FROM tgt JOIN ud ON ud.user_id = tgt.user_id AND ud.date - tgt.cohort_date BETWEEN 0 AND 14 GROUP BY 1, 2),
sizes AS (SELECT cohort_date, COUNT(*) AS members FROM last GROUP BY 1),
sh AS (SELECT s.cohort_date, d.day, (SELECT COUNT(*) FROM last l WHERE l.cohort_date = s.cohort_date AND l.last >= d.day)
              / s.members AS share
       FROM sizes s, (SELECT CAST(x AS INTEGER) AS day FROM range(0, 15) t(x)) d)
SELECT day, MAX(share) FILTER (WHERE cohort_date = DATE '2026-03-13') AS target_share,
       MEDIAN(share) FILTER (WHERE cohort_date < DATE '2026-03-13') AS baseline_median,
       CAST(COUNT(*) FILTER (WHERE cohort_date < DATE '2026-03-13') AS BIGINT) AS baseline_cohorts
FROM sh GROUP BY day
"""

COHORT_COMPARISON_SQL = f"""
WITH m AS ({COHORT_MATRIX_SQL}),
l AS (SELECT cohort_date, lifetime, 'users' AS measure, CAST(users AS DOUBLE) AS value FROM m
      UNION ALL SELECT cohort_date, lifetime, 'ctr', ctr FROM m
      UNION ALL SELECT cohort_date, lifetime, 'views_per_user', views_per_user FROM m
      UNION ALL SELECT cohort_date, lifetime, 'likes_per_user', likes_per_user FROM m
      UNION ALL SELECT cohort_date, lifetime, 'views_per_member', views_per_member FROM m
      UNION ALL SELECT cohort_date, lifetime, 'likes_per_member', likes_per_member FROM m
      UNION ALL SELECT cohort_date, lifetime, 'retention', retention FROM m),
b AS (SELECT * FROM l WHERE cohort_date < DATE '2026-03-13' AND dayofweek(cohort_date) = dayofweek(DATE '2026-03-13')),
g AS (SELECT CAST(x AS INTEGER) AS lifetime, ms.measure FROM range(0, 24) t(x),
      (SELECT UNNEST(['users', 'ctr', 'views_per_user', 'likes_per_user', 'views_per_member', 'likes_per_member',
                      'retention']) AS measure) ms)
SELECT g.lifetime, g.measure,
       (SELECT value FROM l WHERE l.cohort_date = DATE '2026-03-13' AND l.lifetime = g.lifetime AND l.measure = g.measure) AS target_value,
       (SELECT MEDIAN(value) FROM b WHERE b.lifetime = g.lifetime AND b.measure = g.measure) AS baseline_median,
       CAST((SELECT COUNT(value) FROM b WHERE b.lifetime = g.lifetime AND b.measure = g.measure) AS BIGINT) AS baseline_cohorts
FROM g
"""

FIRST_DAY_COMPARISON_SQL = f"""
WITH {_COHORT},
d0 AS (SELECT c.cohort_date, COUNT(*) AS users, SUM(ud.views) AS views, SUM(ud.likes) AS likes
       FROM c JOIN ud ON ud.user_id = c.user_id AND ud.date = c.cohort_date GROUP BY 1),
p AS (SELECT c.cohort_date, COUNT(DISTINCT f.post_id) AS posts
      FROM c JOIN ({_FEED}) f ON f.user_id = c.user_id AND f.date = c.cohort_date GROUP BY 1),
per AS (SELECT d0.cohort_date, CAST(users AS DOUBLE) AS users, CAST(posts AS DOUBLE) AS posts, CAST(views AS DOUBLE) AS views,
               CAST(likes AS DOUBLE) AS likes, likes / NULLIF(views, 0) AS ctr, posts / users AS posts_per_user,
               views / users AS views_per_user, likes / users AS likes_per_user FROM d0 JOIN p USING (cohort_date)),
l AS (SELECT cohort_date, 'users' AS measure, users AS value FROM per UNION ALL SELECT cohort_date, 'posts', posts FROM per
      UNION ALL SELECT cohort_date, 'views', views FROM per UNION ALL SELECT cohort_date, 'likes', likes FROM per
      UNION ALL SELECT cohort_date, 'ctr', ctr FROM per UNION ALL SELECT cohort_date, 'posts_per_user', posts_per_user FROM per
      UNION ALL SELECT cohort_date, 'views_per_user', views_per_user FROM per
      UNION ALL SELECT cohort_date, 'likes_per_user', likes_per_user FROM per)
SELECT measure, MAX(value) FILTER (WHERE cohort_date = DATE '2026-03-13') AS target_value,
       MEDIAN(value) FILTER (WHERE cohort_date < DATE '2026-03-13' AND dayofweek(cohort_date) = dayofweek(DATE '2026-03-13')) AS baseline_median,
       CAST(COUNT(value) FILTER (WHERE cohort_date < DATE '2026-03-13' AND dayofweek(cohort_date) = dayofweek(DATE '2026-03-13')) AS BIGINT) AS baseline_cohorts
FROM l GROUP BY measure
"""

SEGMENT_RETENTION_SQL = f"""
WITH {_COHORT},
mem AS (SELECT * FROM c WHERE cohort_date = DATE '2026-03-13'
        OR (cohort_date < DATE '2026-03-13' AND dayofweek(cohort_date) = dayofweek(DATE '2026-03-13'))),
fr AS (SELECT f.user_id, mem.cohort_date, f.time, CAST(f.gender AS VARCHAR) AS gender, f.os, f.country, f.city
       FROM ({_FEED}) f JOIN mem ON mem.user_id = f.user_id AND f.date = mem.cohort_date),
seg AS (SELECT user_id, cohort_date, FIRST(gender ORDER BY time, gender NULLS FIRST) AS gender,
               FIRST(os ORDER BY time, os NULLS FIRST) AS os, FIRST(country ORDER BY time, country NULLS FIRST) AS country,
               FIRST(city ORDER BY time, city NULLS FIRST) AS city FROM fr GROUP BY 1, 2),
topc AS (SELECT country FROM (SELECT country, COUNT(DISTINCT user_id) AS n FROM feed_actions GROUP BY 1)
         ORDER BY n DESC, country NULLS FIRST LIMIT 3),
topy AS (SELECT city FROM (SELECT city, COUNT(DISTINCT user_id) AS n FROM feed_actions GROUP BY 1)
         ORDER BY n DESC, city NULLS FIRST LIMIT 3),
act AS (SELECT seg.*, ud.date - seg.cohort_date AS lifetime FROM seg JOIN ud ON ud.user_id = seg.user_id
        WHERE ud.date - seg.cohort_date BETWEEN 0 AND LEAST(DATE '2026-04-05' - seg.cohort_date, 23)),
l AS (SELECT cohort_date, lifetime, 'gender' AS dimension, gender AS value FROM act
      UNION ALL SELECT cohort_date, lifetime, 'os', os FROM act
      UNION ALL SELECT cohort_date, lifetime, 'country', country FROM act
                WHERE EXISTS (SELECT 1 FROM topc WHERE topc.country IS NOT DISTINCT FROM act.country)
      UNION ALL SELECT cohort_date, lifetime, 'city', city FROM act
                WHERE EXISTS (SELECT 1 FROM topy WHERE topy.city IS NOT DISTINCT FROM act.city)),
cells AS (SELECT cohort_date, dimension, value, lifetime, COUNT(*) AS active FROM l GROUP BY ALL),
ret AS (SELECT a.cohort_date, a.dimension, a.value, a.lifetime, a.active / d.active AS r FROM cells a JOIN cells d
        ON d.cohort_date = a.cohort_date AND d.dimension = a.dimension AND d.value IS NOT DISTINCT FROM a.value
        AND d.lifetime = 0)
SELECT dimension, value, CAST(lifetime AS INTEGER) AS lifetime,
       MAX(r) FILTER (WHERE cohort_date = DATE '2026-03-13') AS target_retention,
       MEDIAN(r) FILTER (WHERE cohort_date < DATE '2026-03-13') AS baseline_median,
       CAST(COUNT(r) FILTER (WHERE cohort_date < DATE '2026-03-13') AS BIGINT) AS baseline_cohorts
FROM ret GROUP BY 1, 2, 3
"""
