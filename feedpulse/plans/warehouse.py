"""Warehouse jobs: fact tables, dimensions and activity cubes written as tables.

Each job writes its table under a fresh folder of the shared output folder
(``spark.checkpoint.dir``), or under ``out_dir`` when given, partitioned by date,
and returns the table read back from storage, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import SENTINEL_BEFORE, as_date, ts_ntz
from feedpulse.operators import warehouse as wh
from feedpulse.plans.defaults import AS_OF, LOG_END, LOG_START
from feedpulse.session import apply_job_conf, run_dir
from feedpulse.sources import Tables
from feedpulse.sources.logs import feed_events, sent_messages
from feedpulse.sources.sinks import read_back, write_and_read, write_table


def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None,
             partition_by=("date",)) -> DataFrame:
    path = out_dir or run_dir(spark, name)
    return write_and_read(df, path, partition_by=partition_by)


def fact_daily_feed(spark: SparkSession, root: str, start: dt.date = LOG_START,
                    end: dt.date = LOG_END, out_dir: str | None = None) -> DataFrame:
    """Daily feed facts per user, written partitioned by date."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    facts = wh.fact_daily_feed(feed_events(t.feed, as_date(start), as_date(end)))
    return _written(spark, facts, "fact_daily_feed", out_dir)


def fact_daily_posts(spark: SparkSession, root: str, start: dt.date = LOG_START,
                     end: dt.date = LOG_END, out_dir: str | None = None) -> DataFrame:
    """Daily facts per post, written partitioned by date."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    facts = wh.fact_daily_posts(feed_events(t.feed, as_date(start), as_date(end)))
    return _written(spark, facts, "fact_daily_posts", out_dir)


def fact_daily_messenger(spark: SparkSession, root: str, start: dt.date = LOG_START,
                         end: dt.date = LOG_END, out_dir: str | None = None) -> DataFrame:
    """Daily messenger facts per user for sending and receiving, written by date."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    facts = wh.fact_daily_messenger(sent_messages(t.messages, as_date(start), as_date(end)))
    return _written(spark, facts, "fact_daily_messenger", out_dir)


def fact_user_connections(spark: SparkSession, root: str, start: dt.date = LOG_START,
                          end: dt.date = LOG_END, out_dir: str | None = None) -> DataFrame:
    """Messages per date, sender and receiver, written partitioned by date."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    facts = wh.fact_user_connections(sent_messages(t.messages, as_date(start), as_date(end)))
    return _written(spark, facts, "fact_user_connections", out_dir)


def _dims(t: Tables, as_of: dt.date) -> DataFrame:
    return wh.dim_users(feed_events(t.feed, LOG_START, as_of), sent_messages(t.messages, LOG_START, as_of), as_of)


def dim_users(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Latest profile of each acting user, versioned as_of + 1."""
    apply_job_conf(spark)
    return _dims(Tables(spark, root), as_date(as_of))


def upsert_user_dimension(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Merge stored snapshots with the logs' latest profiles into a new snapshot.

    The new snapshot goes to its own folder, keyed by version, so the stored
    input is never overwritten.
    """
    apply_job_conf(spark)
    as_of = as_date(as_of)
    t = Tables(spark, root)
    merged = wh.upsert_latest(t.snapshots, _dims(t, as_of))
    path = out_dir or run_dir(spark, "dim_users")
    version = as_of + dt.timedelta(days=1)
    write_table(merged.withColumn("snapshot", F.lit(version)), path, partition_by=("snapshot",))
    return read_back(spark, f"{path}/snapshot={version}").select(*merged.columns)


def earliest_event_date(t: Tables) -> dt.date | None:
    """Date of the earliest real event over both logs (a single scalar)."""
    real = F.col("time") >= ts_ntz(SENTINEL_BEFORE)
    lows = (t.feed.where(real).select(F.min("time").alias("t"))
            .unionByName(t.messages.where(real).select(F.min("time").alias("t"))))
    low = lows.agg(F.min("t")).first()[0]
    return low.date() if low is not None else None


def dim_dates(spark: SparkSession, root: str, start: dt.date | None = None, days: int = 730) -> DataFrame:
    """Calendar from January 1 of the first event's year (or ``start``)."""
    apply_job_conf(spark)
    if start is None:
        first = earliest_event_date(Tables(spark, root)) or LOG_START
        start = dt.date(first.year, 1, 1)
    return wh.dim_dates(spark, as_date(start), days)


def _cube_inputs(t: Tables, as_of: dt.date):
    feed_ev = feed_events(t.feed, LOG_START, as_of)
    msg_ev = sent_messages(t.messages, LOG_START, as_of)
    return feed_ev, msg_ev, wh.dim_users(feed_ev, msg_ev, as_of)


def app_daily_activity(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """App activity cube per date and profile dimensions, written by date."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    feed_ev, msg_ev, dims = _cube_inputs(Tables(spark, root), as_of)
    return _written(spark, wh.app_daily_activity(feed_ev, msg_ev, dims, as_of), "app_daily_activity", out_dir)


def feed_daily_activity(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Feed activity cube per date and profile dimensions, written by date."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    feed_ev, _, dims = _cube_inputs(Tables(spark, root), as_of)
    cube = wh.feed_daily_activity(wh.fact_daily_feed(feed_ev), dims, as_of)
    return _written(spark, cube, "feed_daily_activity", out_dir)


def messenger_daily_activity(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """Messenger activity cube per date and profile dimensions, written by date."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    _, msg_ev, dims = _cube_inputs(Tables(spark, root), as_of)
    cube = wh.messenger_daily_activity(wh.fact_daily_messenger(msg_ev), dims, as_of)
    return _written(spark, cube, "messenger_daily_activity", out_dir)


# Reference SQL (DuckDB) at the default parameters, over views named after the tables.
_FEED_SPAN = ("SELECT user_id, post_id, action, time, CAST(time AS DATE) AS date, gender, age, os, source, "
              "country, city, exp_group FROM feed_actions WHERE action IN ('view', 'like') "
              "AND time >= TIMESTAMP '2026-01-05' AND time < TIMESTAMP '2026-04-06'")
_MSG_SPAN = ("SELECT user_id, receiver_id, time, CAST(time AS DATE) AS date, gender, age, os, source, country, "
             "city, exp_group FROM message_actions WHERE receiver_id IS NOT NULL "
             "AND time >= TIMESTAMP '2026-01-05' AND time < TIMESTAMP '2026-04-06'")

FACT_DAILY_FEED_SQL = f"""
WITH p AS (SELECT date, user_id, post_id,
                  COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes,
                  MIN(time) FILTER (WHERE action = 'view') AS fv, MAX(time) FILTER (WHERE action = 'view') AS lv,
                  MIN(time) FILTER (WHERE action = 'like') AS fl, MAX(time) FILTER (WHERE action = 'like') AS ll
           FROM ({_FEED_SPAN}) GROUP BY date, user_id, post_id)
SELECT date, user_id, MIN(fv) AS first_view_time, MIN(fl) AS first_like_time, MAX(lv) AS last_view_time,
       MAX(ll) AS last_like_time, CAST(COUNT(*) AS BIGINT) AS posts, CAST(SUM(views) AS BIGINT) AS views,
       CAST(SUM(likes) AS BIGINT) AS likes,
       CASE WHEN SUM(views) >= 2 THEN date_diff('second', MIN(fv), MAX(lv)) / (SUM(views) - 1) END AS avg_time_between_views,
       CASE WHEN SUM(likes) >= 2 THEN date_diff('second', MIN(fl), MAX(ll)) / (SUM(likes) - 1) END AS avg_time_between_likes,
       SUM(date_diff('second', fv, fl) * (views + likes)) FILTER (WHERE fl >= fv)
         / SUM(views + likes) FILTER (WHERE fl >= fv) AS avg_view_to_like_seconds
FROM p GROUP BY date, user_id
"""

FACT_DAILY_POSTS_SQL = f"""
SELECT date, post_id, MIN(time) AS first_action_time, MAX(time) AS last_action_time,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE action = 'view') AS BIGINT) AS unique_viewers,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE action = 'like') AS BIGINT) AS unique_likers,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') >= 2 THEN
         date_diff('second', MIN(time) FILTER (WHERE action = 'view'), MAX(time) FILTER (WHERE action = 'view'))
         / (COUNT(*) FILTER (WHERE action = 'view') - 1) END AS avg_time_between_views,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'like') >= 2 THEN
         date_diff('second', MIN(time) FILTER (WHERE action = 'like'), MAX(time) FILTER (WHERE action = 'like'))
         / (COUNT(*) FILTER (WHERE action = 'like') - 1) END AS avg_time_between_likes,
       CASE WHEN MIN(time) FILTER (WHERE action = 'like') >= MIN(time) FILTER (WHERE action = 'view') THEN
         CAST(date_diff('second', MIN(time) FILTER (WHERE action = 'view'), MIN(time) FILTER (WHERE action = 'like')) AS DOUBLE)
       END AS avg_view_to_like_seconds
FROM ({_FEED_SPAN}) GROUP BY date, post_id
"""

FACT_DAILY_MESSENGER_SQL = f"""
WITH r AS (SELECT date, user_id AS uid, receiver_id AS other, time, 'sent' AS role FROM ({_MSG_SPAN})
           UNION ALL SELECT date, receiver_id, user_id, time, 'received' FROM ({_MSG_SPAN}))
SELECT date, uid AS user_id,
       MIN(time) FILTER (WHERE role = 'sent') AS first_sent_time, MAX(time) FILTER (WHERE role = 'sent') AS last_sent_time,
       CAST(COUNT(DISTINCT other) FILTER (WHERE role = 'sent') AS BIGINT) AS users_sent,
       CAST(COUNT(*) FILTER (WHERE role = 'sent') AS BIGINT) AS messages_sent,
       CASE WHEN COUNT(*) FILTER (WHERE role = 'sent') >= 2 THEN date_diff('second', MIN(time) FILTER (WHERE role = 'sent'),
         MAX(time) FILTER (WHERE role = 'sent')) / (COUNT(*) FILTER (WHERE role = 'sent') - 1) END AS avg_time_between_messages_sent,
       MIN(time) FILTER (WHERE role = 'received') AS first_received_time,
       MAX(time) FILTER (WHERE role = 'received') AS last_received_time,
       CAST(COUNT(DISTINCT other) FILTER (WHERE role = 'received') AS BIGINT) AS users_received,
       CAST(COUNT(*) FILTER (WHERE role = 'received') AS BIGINT) AS messages_received,
       CASE WHEN COUNT(*) FILTER (WHERE role = 'received') >= 2 THEN date_diff('second', MIN(time) FILTER (WHERE role = 'received'),
         MAX(time) FILTER (WHERE role = 'received')) / (COUNT(*) FILTER (WHERE role = 'received') - 1) END
         AS avg_time_between_messages_received
FROM r GROUP BY date, uid
"""

FACT_USER_CONNECTIONS_SQL = f"""
SELECT date, user_id AS sender_id, receiver_id, CAST(COUNT(*) AS BIGINT) AS messages_count
FROM ({_MSG_SPAN}) GROUP BY date, user_id, receiver_id
"""

_LATEST_ACTING = f"""
SELECT user_id, gender, age, os, source, country, city, exp_group FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY time DESC, gender DESC NULLS LAST, age DESC NULLS LAST,
         os DESC NULLS LAST, source DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST,
         exp_group DESC NULLS LAST) AS rn
  FROM (SELECT user_id, time, gender, age, os, source, country, city, exp_group FROM ({_FEED_SPAN})
        UNION ALL SELECT user_id, time, gender, age, os, source, country, city, exp_group FROM ({_MSG_SPAN})))
WHERE rn = 1
"""

DIM_USERS_SQL = f"""
SELECT user_id, gender, age, os, source, country, city, exp_group, DATE '2026-04-06' AS version
FROM ({_LATEST_ACTING})
"""

UPSERT_USER_DIMENSION_SQL = f"""
SELECT user_id, gender, age, os, source, country, city, exp_group, version FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY version DESC, gender DESC NULLS LAST, age DESC NULLS LAST,
         os DESC NULLS LAST, source DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST,
         exp_group DESC NULLS LAST) AS rn
  FROM (SELECT user_id, gender, age, os, source, country, city, exp_group, version FROM user_snapshots
        UNION ALL SELECT * FROM ({DIM_USERS_SQL})))
WHERE rn = 1
"""

DIM_DATES_SQL = """
WITH s AS (SELECT MAKE_DATE(YEAR(MIN(t)), 1, 1) AS start FROM (
             SELECT MIN(time) AS t FROM feed_actions WHERE time >= TIMESTAMP '2000-01-01'
             UNION ALL SELECT MIN(time) FROM message_actions WHERE time >= TIMESTAMP '2000-01-01'))
SELECT CAST(d AS DATE) AS date, CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend, CAST(weekofyear(d) AS INTEGER) AS week_number
FROM s, generate_series(s.start, s.start + INTERVAL 729 DAY, INTERVAL 1 DAY) t(d)
"""

_CUBE_DIMS = "gender, age, source, os, city, country"

APP_DAILY_ACTIVITY_SQL = f"""
WITH f AS (SELECT date, user_id, COUNT(*) FILTER (WHERE action = 'view') AS v,
                  COUNT(*) FILTER (WHERE action = 'like') AS l FROM ({_FEED_SPAN}) GROUP BY 1, 2),
m AS (SELECT date, user_id AS uid, 1 AS sent FROM ({_MSG_SPAN}) UNION ALL SELECT date, receiver_id, 0 FROM ({_MSG_SPAN})),
ma AS (SELECT date, uid AS user_id, SUM(sent) AS s FROM m GROUP BY 1, 2),
ud AS (SELECT COALESCE(f.date, ma.date) AS date, COALESCE(f.user_id, ma.user_id) AS user_id, COALESCE(v, 0) AS v,
              COALESCE(l, 0) AS l, COALESCE(s, 0) AS s, f.user_id IS NOT NULL AS is_feed, ma.user_id IS NOT NULL AS is_msg
       FROM f FULL JOIN ma ON f.date = ma.date AND f.user_id = ma.user_id),
lt AS (SELECT *, date - MIN(date) OVER (PARTITION BY user_id) AS lifetime FROM ud),
r AS (SELECT lt.*, d.gender, d.age, d.source, d.os, d.city, d.country FROM lt LEFT JOIN ({DIM_USERS_SQL}) d USING (user_id)),
x AS (SELECT date, {_CUBE_DIMS}, 1 AS t, CAST(is_feed AND NOT is_msg AS INT) AS fo, CAST(is_msg AND NOT is_feed AS INT) AS mo,
             CAST(is_feed AND is_msg AS INT) AS b, CAST(is_msg AS INT) AS mu, CAST(lifetime = 0 AS INT) AS n0,
             CAST(lifetime = 7 AS INT) AS n7d, 0 AS n7a, v, l, s FROM r
      UNION ALL
      SELECT date + 7, {_CUBE_DIMS}, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0 FROM r
      WHERE lifetime = 0 AND date + 7 <= DATE '2026-04-05')
SELECT date, {_CUBE_DIMS}, CAST(SUM(t) AS BIGINT) AS total_users, CAST(SUM(fo) AS BIGINT) AS feed_only_users,
       CAST(SUM(mo) AS BIGINT) AS messenger_only_users, CAST(SUM(b) AS BIGINT) AS both_services_users,
       CAST(SUM(mu) AS BIGINT) AS messenger_users, CAST(SUM(n0) AS BIGINT) AS new_users_lifetime_0,
       CAST(SUM(n7d) AS BIGINT) AS users_lifetime_7d, CAST(SUM(n7a) AS BIGINT) AS new_users_7_days_ago,
       CAST(SUM(v) AS BIGINT) AS views, CAST(SUM(l) AS BIGINT) AS likes, CAST(SUM(s) AS BIGINT) AS messages_sent
FROM x GROUP BY ALL
"""

FEED_DAILY_ACTIVITY_SQL = f"""
WITH fd AS ({FACT_DAILY_FEED_SQL}),
lt AS (SELECT *, date - MIN(date) OVER (PARTITION BY user_id) AS lifetime FROM fd),
r AS (SELECT lt.*, d.gender, d.age, d.source, d.os, d.city, d.country FROM lt LEFT JOIN ({DIM_USERS_SQL}) d USING (user_id)),
x AS (SELECT date, {_CUBE_DIMS}, views, likes, posts, avg_view_to_like_seconds AS vl, 1 AS fu,
             CAST(lifetime = 0 AS INT) AS n0, CAST(lifetime = 7 AS INT) AS n7d, 0 AS n7a FROM r
      UNION ALL
      SELECT date + 7, {_CUBE_DIMS}, 0, 0, 0, NULL, 0, 0, 0, 1 FROM r WHERE lifetime = 0 AND date + 7 <= DATE '2026-04-05')
SELECT date, {_CUBE_DIMS}, CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(likes) AS BIGINT) AS likes,
       CAST(SUM(posts) AS BIGINT) AS posts, COALESCE(AVG(vl), 0.0) AS avg_view_to_like_seconds,
       CAST(SUM(fu) AS BIGINT) AS feed_users, CAST(SUM(n0) AS BIGINT) AS feed_new_users_lifetime_0,
       CAST(SUM(n7d) AS BIGINT) AS feed_users_lifetime_7d, CAST(SUM(n7a) AS BIGINT) AS feed_new_users_7_days_ago
FROM x GROUP BY ALL
"""

MESSENGER_DAILY_ACTIVITY_SQL = f"""
WITH md AS ({FACT_DAILY_MESSENGER_SQL}),
lt AS (SELECT *, date - MIN(date) OVER (PARTITION BY user_id) AS lifetime FROM md),
r AS (SELECT lt.*, d.gender, d.age, d.source, d.os, d.city, d.country FROM lt LEFT JOIN ({DIM_USERS_SQL}) d USING (user_id)),
x AS (SELECT date, {_CUBE_DIMS}, CAST(messages_sent > 0 AS INT) AS ts, CAST(messages_received > 0 AND messages_sent = 0 AS INT) AS tr,
             CAST(messages_received > 0 AS INT) AS ar, CAST(lifetime = 0 AS INT) AS n0, CAST(lifetime = 7 AS INT) AS n7d,
             0 AS n7a, messages_sent AS ms, avg_time_between_messages_sent AS gap FROM r
      UNION ALL
      SELECT date + 7, {_CUBE_DIMS}, 0, 0, 0, 0, 0, 1, 0, NULL FROM r WHERE lifetime = 0 AND date + 7 <= DATE '2026-04-05')
SELECT date, {_CUBE_DIMS}, CAST(SUM(ts) AS BIGINT) AS total_senders, CAST(SUM(tr) AS BIGINT) AS total_receivers,
       CAST(SUM(ar) AS BIGINT) AS all_receivers, CAST(SUM(n0) AS BIGINT) AS new_users_lifetime_0,
       CAST(SUM(n7d) AS BIGINT) AS users_lifetime_7d, CAST(SUM(n7a) AS BIGINT) AS new_messenger_users_7_days_ago,
       CAST(SUM(ms) AS BIGINT) AS messages_sent, AVG(gap) AS avg_time_between_messages_sent
FROM x GROUP BY ALL
"""
