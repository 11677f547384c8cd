"""Loading jobs: typed scan, validation, profile, verified copy, nightly load and backfill."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from feedpulse.plans import etl
from feedpulse.plans import warehouse as wh_jobs
from feedpulse.sources import quality
from feedpulse.sources.sinks import content, copy_table, verify_copy

from conftest import assert_same, rows_of


@pytest.mark.parametrize("job,sql", [(etl.read_logs_typed, etl.READ_LOGS_TYPED_SQL),
                                     (etl.validate_and_quarantine, etl.VALIDATE_AND_QUARANTINE_SQL),
                                     (etl.bulk_copy_logs, etl.BULK_COPY_LOGS_SQL),
                                     (etl.profile_feed_log, etl.PROFILE_FEED_LOG_SQL)],
                         ids=["read_logs_typed", "validate_and_quarantine", "bulk_copy_logs", "profile_feed_log"])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_quarantine_holds_bad_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "q")
    counts = {(r.log, r.reason): r.rows for r in etl.validate_and_quarantine(spark, sf001, out_dir=out).collect()}
    q = spark.read.parquet(out)
    bad = counts.get(("feed", "bad_action"), 0)
    assert q.where((F.col("log") == "feed") & (F.col("reason") == "bad_action")).count() == bad
    assert q.where(F.col("reason") == "ok").count() == 0


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, 2)], "user_id long, post_id long")
    with pytest.raises(quality.ValidationError):
        quality.require_columns(df.columns, quality.FEED_REQUIRED, "feed")


def test_profile_against_duckdb(spark, sf001):
    prof = {r.column_name: r for r in etl.profile_feed_log(spark, sf001).collect()}
    assert len(prof) == 11
    path = os.path.join(sf001, "feed_actions.parquet")
    con = duckdb.connect()
    n, nn, dist, mn, mx, mean, q25, q50, q75 = con.execute(
        f"SELECT COUNT(*), COUNT(age), COUNT(DISTINCT age), MIN(age), MAX(age), AVG(age), "
        f"quantile_cont(age, 0.25), quantile_cont(age, 0.5), quantile_cont(age, 0.75) FROM '{path}'").fetchone()
    age = prof["age"]
    assert (age.non_null, age.nulls, age.distinct_values) == (nn, n - nn, dist)
    assert (age.min_value, age.max_value) == (str(mn), str(mx))
    assert abs(age.mean - mean) < 1e-9 and (age.q25, age.q50, age.q75) == (q25, q50, q75)
    dups = con.execute(f"SELECT COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM '{path}')) FROM '{path}'").fetchone()[0]
    assert age.duplicate_rows == dups
    top = con.execute(f"SELECT city, COUNT(*) c FROM '{path}' WHERE city IS NOT NULL GROUP BY city "
                      f"ORDER BY c DESC, city LIMIT 1").fetchone()
    assert (prof["city"].top_value, prof["city"].top_count) == top
    tmin = con.execute(f"SELECT strftime(MIN(time), '%Y-%m-%d %H:%M:%S') FROM '{path}'").fetchone()[0]
    assert prof["time"].min_value == tmin and prof["city"].mean is None


def test_daily_load_rerun_is_harmless(spark, sf001, tmp_path):
    base = str(tmp_path / "wh")
    day = dt.date(2026, 3, 18)
    first = rows_of(etl.daily_warehouse_load(spark, sf001, day, warehouse_dir=base))
    again = rows_of(etl.daily_warehouse_load(spark, sf001, day, warehouse_dir=base))
    assert first == again and len(first) == 5
    facts = spark.read.parquet(f"{base}/fact_daily_feed")
    full = wh_jobs.fact_daily_feed(spark, sf001, day, day)
    assert rows_of(facts) == rows_of(full.select(*facts.columns))


def test_backfill_resumes_to_full_result(spark, sf001, tmp_path):
    start, end = dt.date(2026, 3, 1), dt.date(2026, 3, 20)
    full_dir, cut_dir = str(tmp_path / "full"), str(tmp_path / "cut")
    full = rows_of(etl.warehouse_backfill(spark, sf001, start, end, warehouse_dir=full_dir, chunk_days=7))
    etl.warehouse_backfill(spark, sf001, start, end, warehouse_dir=cut_dir, chunk_days=7, stop_after_chunks=1)
    resumed = rows_of(etl.warehouse_backfill(spark, sf001, start, end, warehouse_dir=cut_dir, chunk_days=7))
    assert full == resumed
    for name in etl.FACT_TABLES:
        a = spark.read.parquet(f"{full_dir}/{name}")
        b = spark.read.parquet(f"{cut_dir}/{name}")
        assert rows_of(a) == rows_of(b.select(*a.columns))
    posts = spark.read.parquet(f"{full_dir}/fact_daily_posts")
    direct = wh_jobs.fact_daily_posts(spark, sf001, start, end)
    assert rows_of(posts) == rows_of(direct.select(*posts.columns))


def test_refresh_rebuilds_cubes_from_stored_facts(spark, sf001, tmp_path):
    from feedpulse.operators import warehouse as wh
    from feedpulse.sources import Tables
    from feedpulse.sources.logs import feed_events, sent_messages

    start, end = dt.date(2026, 3, 1), dt.date(2026, 3, 14)
    base = str(tmp_path / "wh")
    rows = etl.refresh_warehouse(spark, sf001, start, end, warehouse_dir=base, chunk_days=7)
    names = {r.table_name for r in rows.select("table_name").distinct().collect()}
    assert names == set(etl.FACT_TABLES) | set(etl.CUBE_TABLES) | {"dim_users"}
    t = Tables(spark, sf001)
    feed_ev, msg_ev = feed_events(t.feed, start, end), sent_messages(t.messages, start, end)
    dims = spark.read.parquet(f"{base}/dim_users/snapshot={end + dt.timedelta(days=1)}")
    direct = wh.app_daily_activity(feed_ev, msg_ev, dims, end)
    stored = spark.read.parquet(f"{base}/app_daily_activity")
    assert rows_of(stored.select(*direct.columns)) == rows_of(direct)


def test_copy_with_a_changed_value_fails(spark, tmp_path):
    rows = spark.createDataFrame([(dt.date(2026, 1, 5), 1, "view"), (dt.date(2026, 1, 6), 2, None), (None, 3, "like"),
                                  (None, 3, "like")], "date date, user_id bigint, action string")
    counts = copy_table(rows, str(tmp_path / "copy"), "date", ("user_id",))
    assert {r["date"]: r["rows"] for r in counts.collect()} == {dt.date(2026, 1, 5): 1, dt.date(2026, 1, 6): 1, None: 2}
    expected = rows.agg(*content(rows.columns)).first().asDict()
    changed = str(tmp_path / "changed")
    rows.replace("view", "like", "action").write.partitionBy("date").parquet(changed)
    with pytest.raises(RuntimeError, match="differs from its source"):
        verify_copy(spark, changed, rows.schema, "date", expected)


def test_copy_of_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([], "date date, user_id bigint")
    assert copy_table(rows, str(tmp_path / "copy"), "date", ("user_id",)).count() == 0
