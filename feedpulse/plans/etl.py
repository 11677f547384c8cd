"""Loading jobs: typed scans, validation with quarantine, bulk copies, the nightly
warehouse load and a resumable backfill.

Fact tables are written partitioned by date with dynamic partition overwrite,
so a rerun replaces exactly the dates it computes. The backfill records in a ledger
next to the facts from which log rows each date was built; a later run builds new
dates and those whose rows have changed since, and skips all others.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedpulse.functions.columns import as_date, time_on_dates
from feedpulse.operators import warehouse as wh
from feedpulse.operators.user_history import latest_profiles, merged_history, user_actions, user_days
from feedpulse.plans.defaults import AS_OF, LOG_END, LOG_START
from feedpulse.session import apply_job_conf, run_dir
from feedpulse.sources import Tables, quality
from feedpulse.sources.ledger import Ledger, Mark, log_marks, undated
from feedpulse.sources.logs import feed_events, read_logs_typed as typed_scan, sent_messages
from feedpulse.sources.schemas import TABLE_SCHEMAS
from feedpulse.sources.sinks import copy_table, dealt_by_date, read_back, write_table

FACT_TABLES = ("fact_daily_feed", "fact_daily_posts", "fact_daily_messenger", "fact_user_connections")
#: The logs that each daily table is built from.
SOURCES = {"fact_daily_feed": {"feed"}, "fact_daily_posts": {"feed"}, "fact_daily_messenger": {"messages"},
           "fact_user_connections": {"messages"}, "user_days": {"feed", "messages"}}


def read_logs_typed(spark: SparkSession, root: str, kind: str | None = None, start: dt.date = LOG_START,
                    end: dt.date = LOG_END) -> DataFrame:
    """Rows of the feed log, the message log, or both (kind None), as stored."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    return typed_scan(t.feed, t.messages, kind, as_date(start), as_date(end))


def validate_and_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reason counts per log; fails on missing columns or a log without valid rows;
    rows that are not 'ok' go to a quarantine table with their reason."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    quality.require_columns(t.stored_columns("feed_actions"), quality.FEED_REQUIRED, "feed_actions")
    quality.require_columns(t.stored_columns("message_actions"), quality.MESSAGE_REQUIRED, "message_actions")
    counts = quality.reason_counts(t.feed, t.messages)
    quality.check_batch(counts)
    path = out_dir or run_dir(spark, "quarantine")
    write_table(quality.quarantine_rows(t.feed, t.messages), path, partition_by=("log", "reason"))
    return counts


def profile_feed_log(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the feed log with its repeated-row count."""
    apply_job_conf(spark)
    return quality.profile(Tables(spark, root).feed)


def bulk_copy_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Copy both logs, as stored, into date-partitioned tables sorted by time and
    user; fails unless the copies hold the same rows, by number and checksum."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    path = out_dir or run_dir(spark, "raw_logs")
    parts = []
    for log, df, name in (("feed", t.feed, "feed_actions"), ("message", t.messages, "message_actions")):
        written = copy_table(df.withColumn("date", F.to_date("time")), f"{path}/{name}", "date", ("time", "user_id"))
        parts.append(written.select(F.lit(log).alias("log"), "date", "rows"))
    return parts[0].unionByName(parts[1])


def _facts(feed_ev: DataFrame, msg_ev: DataFrame) -> dict[str, DataFrame]:
    """The daily tables, each from log rows that are shuffled once and need no other order to be written by date.

    The rows of a post on one date meet in one task. A pinned post with a tenth of
    all rows is thus a task of its own for each date.
    """
    return {"fact_daily_feed": wh.fact_daily_feed(dealt_by_date(feed_ev, "user_id")),
            "fact_daily_posts": wh.fact_daily_posts(dealt_by_date(feed_ev, "post_id")),
            "fact_daily_messenger": wh.messenger_days(dealt_by_date(wh.message_roles(msg_ev), "user_id")),
            "fact_user_connections": wh.fact_user_connections(dealt_by_date(msg_ev, "user_id")),
            "user_days": user_days(dealt_by_date(user_actions(feed_ev, msg_ev), "user_id"))}


def _counts(spark: SparkSession, base: str, dates: list[dt.date], facts: dict[str, DataFrame]) -> DataFrame:
    """Rows per fact table and date; a table without any row yet counts as empty."""
    parts = []
    for name in facts:
        back = read_back(spark, f"{base}/{name}", facts[name].schema).where(F.col("date").isin(dates))
        parts.append(back.groupBy("date").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "date", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_warehouse_load(spark: SparkSession, root: str, day: dt.date = AS_OF,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Load one day: validate, quarantine bad rows, replace the day's fact
    partitions and write a new user dimension snapshot (version day + 1).

    Nothing is written when a required column is missing or a log has no
    valid row that day. Returns (table_name, date, rows) per written table.
    """
    apply_job_conf(spark)
    day = as_date(day)
    t = Tables(spark, root)
    base = warehouse_dir or run_dir(spark, "warehouse")
    quality.require_columns(t.stored_columns("feed_actions"), quality.FEED_REQUIRED, "feed_actions")
    quality.require_columns(t.stored_columns("message_actions"), quality.MESSAGE_REQUIRED, "message_actions")
    feed_day = t.feed.where(time_on_dates("time", day, day))
    msg_day = t.messages.where(time_on_dates("time", day, day))
    quality.check_batch(quality.reason_counts(feed_day, msg_day))
    write_table(quality.quarantine_rows(feed_day, msg_day).withColumn("date", F.lit(day)),
                f"{base}/quarantine", partition_by=("date",))
    feed_ev, msg_ev = feed_events(feed_day, day, day), sent_messages(msg_day, day, day)
    facts = _facts(feed_ev, msg_ev)
    for name, df in facts.items():
        write_table(df, f"{base}/{name}", partition_by=("date",), dealt=True)
    version = day + dt.timedelta(days=1)
    dim = wh.upsert_latest(t.snapshots, wh.dim_users(feed_ev, msg_ev, day))
    write_table(dim.withColumn("snapshot", F.lit(version)), f"{base}/dim_users", partition_by=("snapshot",))
    dim_rows = read_back(spark, f"{base}/dim_users/snapshot={version}").agg(F.count("*").alias("rows")).select(
        F.lit("dim_users").alias("table_name"), F.lit(day).alias("date"), "rows")
    return _counts(spark, base, [day], facts).where(F.col("table_name").isin(*FACT_TABLES)).unionByName(dim_rows)


def load_changed_dates(spark: SparkSession, t: Tables, base: str, start: dt.date, end: dt.date, chunk_days: int = 31,
                       stop_after_chunks: int | None = None) -> bool:
    """Build the daily tables of all dates from ``start`` to ``end`` whose log rows differ from those recorded.

    Returns whether nothing is left to do. A run that stops between writing a chunk
    of dates and recording it builds the chunk again, which replaces it.
    """
    ledger = Ledger(spark, base)
    marks = log_marks(t.feed, t.messages, start, end)
    known = {date: Mark(entry.mark) for date, entry in ledger.entries().items() if date is None or start <= date <= end}
    # Dates without any row left are recorded as such; their stored facts no longer count.
    marks |= {date: Mark() for date in known if date not in marks}
    changed = [date for date, mark in marks.items() if date not in known or known[date].text != mark.text]
    due = sorted(date for date in changed if date is not None)
    if None in changed:
        rows = quality.quarantine_rows(t.feed.where(undated()), t.messages.where(undated()))
        write_table(rows.withColumn("date", F.to_date("time")), f"{base}/quarantine", partition_by=("date",))
        ledger.record({None: marks[None]}, [])
    for n, first in enumerate(range(0, len(due), chunk_days)):
        if n == stop_after_chunks:
            return False
        chunk = due[first:first + chunk_days]

        def dated(log: DataFrame) -> DataFrame:
            return log.where(time_on_dates("time", chunk[0], chunk[-1]) & F.to_date("time").isin(chunk))

        feed, messages = dated(t.feed), dated(t.messages)
        write_table(quality.quarantine_rows(feed, messages).withColumn("date", F.to_date("time")), f"{base}/quarantine",
                    partition_by=("date",))
        facts = _facts(feed_events(feed), sent_messages(messages))
        for name, rows in facts.items():
            write_table(rows, f"{base}/{name}", partition_by=("date",), dealt=True)
        # A date that has lost its valid rows keeps its old files, which no longer count.
        counts = [(r["date"], r["table_name"], r["rows"]) for r in _counts(spark, base, chunk, facts).collect()
                  if marks[r["date"]].valid & SOURCES[r["table_name"]]]
        ledger.record({date: marks[date] for date in chunk}, counts)
    return True


@lru_cache(maxsize=1)
def _stored_schemas(spark: SparkSession) -> dict[str, StructType]:
    feed, messages = (spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in ("feed_actions", "message_actions"))
    return {name: rows.schema for name, rows in _facts(feed_events(feed), sent_messages(messages)).items()}


def stored_table(spark: SparkSession, base: str, name: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of one daily table of the warehouse in ``base``; no rows where none were stored."""
    return Ledger(spark, base).table(name, _stored_schemas(spark)[name], start, end)


def warehouse_backfill(spark: SparkSession, root: str, start: dt.date = LOG_START, end: dt.date = LOG_END,
                       warehouse_dir: str | None = None, chunk_days: int = 31,
                       stop_after_chunks: int | None = None) -> DataFrame:
    """Bring the fact tables of start..end in line with the logs, in chunks of dates,
    then write the user dimension as of ``end``.

    A rerun on the same folder builds only dates whose log rows have changed or that
    an earlier run did not reach; the tables then equal those of a full rebuild.
    ``stop_after_chunks`` ends the run early (for drills of a stopped job). Returns
    (table_name, date, rows) for every table and date.
    """
    apply_job_conf(spark)
    start, end = as_date(start), as_date(end)
    t = Tables(spark, root)
    base = warehouse_dir or run_dir(spark, "warehouse")
    finished = load_changed_dates(spark, t, base, start, end, chunk_days, stop_after_chunks)
    stored = [(name, date, rows) for date, entry in Ledger(spark, base).entries().items() if date is not None and start <= date <= end
              for name, rows in entry.rows.items() if name in FACT_TABLES]
    loaded = spark.createDataFrame(stored, "table_name string, date date, rows bigint")
    if not finished:
        return loaded
    days = stored_table(spark, base, "user_days", start, end)
    dim = wh.upsert_latest(t.snapshots, latest_profiles(merged_history(days, None, [], []), end))
    version = end + dt.timedelta(days=1)
    write_table(dim.withColumn("snapshot", F.lit(version)), f"{base}/dim_users", partition_by=("snapshot",))
    dim_rows = read_back(spark, f"{base}/dim_users/snapshot={version}").agg(F.count("*").alias("rows")).select(
        F.lit("dim_users").alias("table_name"), F.lit(end).alias("date"), "rows")
    return loaded.unionByName(dim_rows)


def user_history(spark: SparkSession, base: str, day: dt.date) -> DataFrame:
    """First touches and latest profile of every user as of ``day``, from the stored daily rows.

    The state of the last earlier day is kept beside the facts. Only dates that were
    loaded since are read and merged into it; the result is kept for the next day.
    """
    entries = {d: e for d, e in Ledger(spark, base).entries().items() if d is not None and d <= day}
    path = f"{base}/user_history"
    try:
        kept = read_back(spark, path).select("as_of", "version").distinct().where(F.col("as_of") <= F.lit(day)).collect()
    except AnalysisException:
        kept = []
    known, as_of, version = None, dt.date.min, 0
    if kept:
        as_of, version = max((r["as_of"], r["version"]) for r in kept)
        known = read_back(spark, path).where((F.col("as_of") == F.lit(as_of)) & (F.col("version") == version))
    changed = sorted(d for d, e in entries.items() if e.version > version or d > as_of)
    if known is None or changed or as_of < day:
        rows = merged_history(stored_table(spark, base, "user_days", min(entries, default=day), day), known, [d for d in changed if d > as_of],
                              [d for d in changed if d <= as_of])
        version = max((e.version for e in entries.values()), default=0)
        rows = rows.withColumns({"as_of": F.lit(day), "version": F.lit(version)})
        write_table(rows, path, partition_by=("as_of", "version"), dealt=True)
        known = read_back(spark, path, rows.schema).where((F.col("as_of") == F.lit(day)) & (F.col("version") == version))
    return known.drop("as_of", "version")


CUBE_TABLES = ("app_daily_activity", "feed_daily_activity", "messenger_daily_activity")


def refresh_warehouse(spark: SparkSession, root: str, start: dt.date = LOG_START, end: dt.date = LOG_END,
                      warehouse_dir: str | None = None, chunk_days: int = 31) -> DataFrame:
    """Backfill the facts and the user dimension, then rebuild the three activity
    cubes from the stored facts and the new dimension snapshot.

    Cubes use each user's latest profile, so a profile change rewrites their
    history; they are rebuilt whole from the facts rather than appended.
    Returns (table_name, date, rows) for the facts, the dimension and the cubes.
    """
    apply_job_conf(spark)
    start, end = as_date(start), as_date(end)
    base = warehouse_dir or run_dir(spark, "warehouse")
    loaded = warehouse_backfill(spark, root, start, end, warehouse_dir=base, chunk_days=chunk_days)
    in_range = F.col("date").between(start, end)
    feed_facts = stored_table(spark, base, "fact_daily_feed", start, end)
    msg_facts = stored_table(spark, base, "fact_daily_messenger", start, end)
    dims = read_back(spark, f"{base}/dim_users/snapshot={end + dt.timedelta(days=1)}")
    cubes = {
        "app_daily_activity": wh.app_daily_activity_from_facts(feed_facts, msg_facts, dims, end),
        "feed_daily_activity": wh.feed_daily_activity(feed_facts, dims, end),
        "messenger_daily_activity": wh.messenger_daily_activity(msg_facts, dims, end),
    }
    parts = [loaded]
    for name, cube in cubes.items():
        write_table(cube, f"{base}/{name}", partition_by=("date",), dealt=True)
        back = read_back(spark, f"{base}/{name}").where(in_range)
        parts.append(back.groupBy("date").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "date", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) at the default parameters.
READ_LOGS_TYPED_SQL = """
SELECT 'feed' AS kind, user_id, post_id, action, CAST(NULL AS BIGINT) AS receiver_id, time, gender, age, os, source,
       country, city, exp_group
FROM feed_actions WHERE time >= TIMESTAMP '2026-01-05' AND time < TIMESTAMP '2026-04-06'
UNION ALL
SELECT 'message', user_id, NULL, NULL, receiver_id, time, gender, age, os, source, country, city, exp_group
FROM message_actions WHERE time >= TIMESTAMP '2026-01-05' AND time < TIMESTAMP '2026-04-06'
"""

VALIDATE_AND_QUARANTINE_SQL = """
SELECT log, reason, CAST(COUNT(*) AS BIGINT) AS rows FROM (
  SELECT 'feed' AS log, CASE WHEN time IS NULL THEN 'null_time' WHEN time < TIMESTAMP '2000-01-01' THEN 'sentinel_time'
         WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action' ELSE 'ok' END AS reason
  FROM feed_actions
  UNION ALL
  SELECT 'message', CASE WHEN time IS NULL THEN 'null_time' WHEN time < TIMESTAMP '2000-01-01' THEN 'sentinel_time'
         WHEN receiver_id IS NULL THEN 'null_receiver' ELSE 'ok' END
  FROM message_actions)
GROUP BY log, reason
"""

BULK_COPY_LOGS_SQL = """
SELECT 'feed' AS log, CAST(time AS DATE) AS date, CAST(COUNT(*) AS BIGINT) AS rows FROM feed_actions GROUP BY 2
UNION ALL
SELECT 'message', CAST(time AS DATE), CAST(COUNT(*) AS BIGINT) FROM message_actions GROUP BY 2
"""


# Reference SQL (DuckDB) of the feed log profile: one SELECT per column.
PROFILE_FEED_LOG_SQL = """
SELECT 'user_id' AS column_name, CAST(COUNT(user_id) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(user_id) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_values,
       CAST(MIN(user_id) AS VARCHAR) AS min_value, CAST(MAX(user_id) AS VARCHAR) AS max_value,
       (SELECT CAST(v AS VARCHAR) FROM (SELECT user_id AS v, COUNT(*) AS n FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT user_id AS v, COUNT(*) AS n FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       AVG(user_id) AS mean, STDDEV_SAMP(user_id) AS std, CAST(COUNT(*) FILTER (WHERE user_id = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE user_id < 0) AS BIGINT) AS negatives, quantile_cont(user_id, 0.25) AS q25, quantile_cont(user_id, 0.5) AS q50, quantile_cont(user_id, 0.75) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
UNION ALL
SELECT 'post_id' AS column_name, CAST(COUNT(post_id) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(post_id) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT post_id) AS BIGINT) AS distinct_values,
       CAST(MIN(post_id) AS VARCHAR) AS min_value, CAST(MAX(post_id) AS VARCHAR) AS max_value,
       (SELECT CAST(v AS VARCHAR) FROM (SELECT post_id AS v, COUNT(*) AS n FROM feed_actions WHERE post_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT post_id AS v, COUNT(*) AS n FROM feed_actions WHERE post_id IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       AVG(post_id) AS mean, STDDEV_SAMP(post_id) AS std, CAST(COUNT(*) FILTER (WHERE post_id = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE post_id < 0) AS BIGINT) AS negatives, quantile_cont(post_id, 0.25) AS q25, quantile_cont(post_id, 0.5) AS q50, quantile_cont(post_id, 0.75) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
UNION ALL
SELECT 'action' AS column_name, CAST(COUNT(action) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(action) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT action) AS BIGINT) AS distinct_values,
       CAST(MIN(action) AS VARCHAR) AS min_value, CAST(MAX(action) AS VARCHAR) AS max_value,
       (SELECT CAST(v AS VARCHAR) FROM (SELECT action AS v, COUNT(*) AS n FROM feed_actions WHERE action IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT action AS v, COUNT(*) AS n FROM feed_actions WHERE action IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
UNION ALL
SELECT 'time' AS column_name, CAST(COUNT(time) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(time) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT time) AS BIGINT) AS distinct_values,
       strftime(MIN(time), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(MAX(time), '%Y-%m-%d %H:%M:%S') AS max_value,
       (SELECT strftime(v, '%Y-%m-%d %H:%M:%S') FROM (SELECT time AS v, COUNT(*) AS n FROM feed_actions WHERE time IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT time AS v, COUNT(*) AS n FROM feed_actions WHERE time IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
UNION ALL
SELECT 'gender' AS column_name, CAST(COUNT(gender) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(gender) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT gender) AS BIGINT) AS distinct_values,
       CAST(MIN(gender) AS VARCHAR) AS min_value, CAST(MAX(gender) AS VARCHAR) AS max_value,
       (SELECT CAST(v AS VARCHAR) FROM (SELECT gender AS v, COUNT(*) AS n FROM feed_actions WHERE gender IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT gender AS v, COUNT(*) AS n FROM feed_actions WHERE gender IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       AVG(gender) AS mean, STDDEV_SAMP(gender) AS std, CAST(COUNT(*) FILTER (WHERE gender = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE gender < 0) AS BIGINT) AS negatives, quantile_cont(gender, 0.25) AS q25, quantile_cont(gender, 0.5) AS q50, quantile_cont(gender, 0.75) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
UNION ALL
SELECT 'age' AS column_name, CAST(COUNT(age) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(age) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT age) AS BIGINT) AS distinct_values,
       CAST(MIN(age) AS VARCHAR) AS min_value, CAST(MAX(age) AS VARCHAR) AS max_value,
       (SELECT CAST(v AS VARCHAR) FROM (SELECT age AS v, COUNT(*) AS n FROM feed_actions WHERE age IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT age AS v, COUNT(*) AS n FROM feed_actions WHERE age IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       AVG(age) AS mean, STDDEV_SAMP(age) AS std, CAST(COUNT(*) FILTER (WHERE age = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE age < 0) AS BIGINT) AS negatives, quantile_cont(age, 0.25) AS q25, quantile_cont(age, 0.5) AS q50, quantile_cont(age, 0.75) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
UNION ALL
SELECT 'os' AS column_name, CAST(COUNT(os) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(os) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT os) AS BIGINT) AS distinct_values,
       CAST(MIN(os) AS VARCHAR) AS min_value, CAST(MAX(os) AS VARCHAR) AS max_value,
       (SELECT CAST(v AS VARCHAR) FROM (SELECT os AS v, COUNT(*) AS n FROM feed_actions WHERE os IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT os AS v, COUNT(*) AS n FROM feed_actions WHERE os IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
UNION ALL
SELECT 'source' AS column_name, CAST(COUNT(source) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(source) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT source) AS BIGINT) AS distinct_values,
       CAST(MIN(source) AS VARCHAR) AS min_value, CAST(MAX(source) AS VARCHAR) AS max_value,
       (SELECT CAST(v AS VARCHAR) FROM (SELECT source AS v, COUNT(*) AS n FROM feed_actions WHERE source IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT source AS v, COUNT(*) AS n FROM feed_actions WHERE source IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
UNION ALL
SELECT 'country' AS column_name, CAST(COUNT(country) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(country) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT country) AS BIGINT) AS distinct_values,
       CAST(MIN(country) AS VARCHAR) AS min_value, CAST(MAX(country) AS VARCHAR) AS max_value,
       (SELECT CAST(v AS VARCHAR) FROM (SELECT country AS v, COUNT(*) AS n FROM feed_actions WHERE country IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT country AS v, COUNT(*) AS n FROM feed_actions WHERE country IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
UNION ALL
SELECT 'city' AS column_name, CAST(COUNT(city) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(city) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT city) AS BIGINT) AS distinct_values,
       CAST(MIN(city) AS VARCHAR) AS min_value, CAST(MAX(city) AS VARCHAR) AS max_value,
       (SELECT CAST(v AS VARCHAR) FROM (SELECT city AS v, COUNT(*) AS n FROM feed_actions WHERE city IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT city AS v, COUNT(*) AS n FROM feed_actions WHERE city IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS BIGINT) AS zeros, CAST(NULL AS BIGINT) AS negatives, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
UNION ALL
SELECT 'exp_group' AS column_name, CAST(COUNT(exp_group) AS BIGINT) AS non_null,
       CAST(COUNT(*) - COUNT(exp_group) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT exp_group) AS BIGINT) AS distinct_values,
       CAST(MIN(exp_group) AS VARCHAR) AS min_value, CAST(MAX(exp_group) AS VARCHAR) AS max_value,
       (SELECT CAST(v AS VARCHAR) FROM (SELECT exp_group AS v, COUNT(*) AS n FROM feed_actions WHERE exp_group IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS top_value,
       CAST(COALESCE((SELECT n FROM (SELECT exp_group AS v, COUNT(*) AS n FROM feed_actions WHERE exp_group IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), 0) AS BIGINT) AS top_count,
       AVG(exp_group) AS mean, STDDEV_SAMP(exp_group) AS std, CAST(COUNT(*) FILTER (WHERE exp_group = 0) AS BIGINT) AS zeros, CAST(COUNT(*) FILTER (WHERE exp_group < 0) AS BIGINT) AS negatives, quantile_cont(exp_group, 0.25) AS q25, quantile_cont(exp_group, 0.5) AS q50, quantile_cont(exp_group, 0.75) AS q75,
       (SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_actions)) AS BIGINT)
        FROM feed_actions) AS duplicate_rows
FROM feed_actions
"""
