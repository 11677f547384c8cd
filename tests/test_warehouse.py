"""Warehouse facts, dimensions and cubes: reference SQL, hand-worked cases and laws."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from feedpulse.operators import warehouse as wh
from feedpulse.plans import warehouse as jobs
from feedpulse.sources import Tables
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedpulse.sources.logs import feed_events, sent_messages

from conftest import assert_same

CASES = [
    (jobs.fact_daily_feed, jobs.FACT_DAILY_FEED_SQL),
    (jobs.fact_daily_posts, jobs.FACT_DAILY_POSTS_SQL),
    (jobs.fact_daily_messenger, jobs.FACT_DAILY_MESSENGER_SQL),
    (jobs.fact_user_connections, jobs.FACT_USER_CONNECTIONS_SQL),
    (jobs.dim_users, jobs.DIM_USERS_SQL),
    (jobs.upsert_user_dimension, jobs.UPSERT_USER_DIMENSION_SQL),
    (jobs.dim_dates, jobs.DIM_DATES_SQL),
    (jobs.app_daily_activity, jobs.APP_DAILY_ACTIVITY_SQL),
    (jobs.feed_daily_activity, jobs.FEED_DAILY_ACTIVITY_SQL),
    (jobs.messenger_daily_activity, jobs.MESSENGER_DAILY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def _feed(spark, rows):
    """Feed rows made up for a test: (user, post, action, time) with a fixed profile."""
    return spark.createDataFrame([
        (u, p, a, dt.datetime.fromisoformat(t), 1, 30, "iOS", "ads", "X", "Y", 1) for u, p, a, t in rows
    ], FEED_SCHEMA)


def test_view_to_like_weighted_by_post_rows(spark):
    feed = _feed(spark, [
        (1, 1, "view", "2026-01-05 10:00:00"), (1, 1, "like", "2026-01-05 10:00:10"),
        (1, 1, "view", "2026-01-05 10:01:00"), (1, 2, "view", "2026-01-05 10:03:00"),
        (1, 2, "like", "2026-01-05 10:03:40")])
    row = wh.fact_daily_feed(feed_events(feed)).collect()[0]
    assert (row.posts, row.views, row.likes) == (2, 3, 2)
    assert row.avg_time_between_views == 90.0
    assert row.avg_time_between_likes == 210.0
    assert row.avg_view_to_like_seconds == 22.0


def test_like_before_view_is_not_kept(spark):
    # Made-up rows for the test; ' view' is a deliberately malformed action.
    feed = _feed(spark, [(1, 1, "like", "2026-01-05 10:00:00"), (1, 1, "view", "2026-01-05 10:00:10"),
                         (1, 2, " view", "2026-01-05 10:00:10")])
    row = wh.fact_daily_feed(feed_events(feed)).collect()[0]
    assert row.avg_view_to_like_seconds is None and row.posts == 1


def test_messenger_both_sides(spark):
    msgs = spark.createDataFrame([(0, 5, dt.datetime(2026, 1, 5, 9), 1, 20, "iOS", "ads", "X", "Y", 1)],
                                 MESSAGE_SCHEMA)
    rows = {r.user_id: r for r in wh.fact_daily_messenger(sent_messages(msgs)).collect()}
    assert rows[0].messages_sent == 1 and rows[0].messages_received == 0
    assert rows[5].messages_sent == 0 and rows[5].messages_received == 1
    assert rows[0].avg_time_between_messages_sent is None and rows[5].first_sent_time is None


def test_sent_equals_received(spark, sf001):
    facts = jobs.fact_daily_messenger(spark, sf001)
    bad = (facts.groupBy("date").agg(F.sum("messages_sent").alias("s"), F.sum("messages_received").alias("r"))
           .where(F.col("s") != F.col("r")).count())
    assert bad == 0


def test_app_cube_totals_match_active_users(spark, sf001):
    cube = jobs.app_daily_activity(spark, sf001)
    facts_feed = jobs.fact_daily_feed(spark, sf001).select("date", "user_id")
    facts_msg = jobs.fact_daily_messenger(spark, sf001).select("date", "user_id")
    active = facts_feed.unionByName(facts_msg).distinct().groupBy("date").count()
    totals = cube.groupBy("date").agg(F.sum("total_users").alias("t"))
    mismatch = active.join(totals, "date", "full").where(~F.col("count").eqNullSafe(F.col("t")))
    assert mismatch.where(F.col("count").isNotNull()).count() == 0
    parts = cube.where(F.col("total_users") != F.col("feed_only_users") + F.col("messenger_only_users")
                       + F.col("both_services_users")).count()
    assert parts == 0


def test_cube_new_users_seven_days_ago(spark, sf001):
    cube = jobs.feed_daily_activity(spark, sf001)
    by_date = {r.date: r for r in cube.groupBy("date").agg(
        F.sum("feed_new_users_lifetime_0").alias("n0"), F.sum("feed_new_users_7_days_ago").alias("n7")).collect()}
    for d, r in by_date.items():
        earlier = by_date.get(d - dt.timedelta(days=7))
        if earlier is not None:
            assert r.n7 == earlier.n0


def test_messenger_cube_receivers(spark, sf001):
    cube = jobs.messenger_daily_activity(spark, sf001)
    assert cube.where(F.col("all_receivers") < F.col("total_receivers")).count() == 0
    assert cube.count() > 0


def test_dim_dates_iso(spark, sf001):
    rows = {r.date: r for r in jobs.dim_dates(spark, sf001, days=10).collect()}
    jan5 = rows[dt.date(2026, 1, 5)]
    assert (jan5.day_of_week, jan5.day_name, jan5.week_number, jan5.is_weekend) == (1, "Monday", 2, False)
    assert rows[dt.date(2026, 1, 1)].week_number == 1 and rows[dt.date(2026, 1, 4)].is_weekend


def test_upsert_keeps_highest_version(spark):
    from feedpulse.sources.schemas import SNAPSHOT_SCHEMA
    cur = spark.createDataFrame([
        Row(user_id=1, gender=1, age=20, os="iOS", source="ads", country="A", city="a", exp_group=1,
            version=dt.date(2026, 1, 5)),
        Row(user_id=2, gender=0, age=30, os="iOS", source="ads", country="A", city="b", exp_group=1,
            version=dt.date(2026, 1, 5))], SNAPSHOT_SCHEMA)
    upd = spark.createDataFrame([
        Row(user_id=1, gender=1, age=21, os="Android", source="ads", country="A", city="a", exp_group=2,
            version=dt.date(2026, 2, 1))], SNAPSHOT_SCHEMA)
    out = {r.user_id: r for r in wh.upsert_latest(cur, upd).collect()}
    assert out[1].os == "Android" and out[1].version == dt.date(2026, 2, 1)
    assert out[2].city == "b"


def test_cube_rows_are_grouped_where_they_are_written(spark, sf0001):
    """No step deals rows out by a hash of the date, after which every task would hold all dates."""
    tables, day = Tables(spark, sf0001), dt.date(2026, 4, 5)
    feed_ev, msg_ev = feed_events(tables.feed, day, day), sent_messages(tables.messages, day, day)
    cube = wh.app_daily_activity(feed_ev, msg_ev, wh.dim_users(feed_ev, msg_ev, day), day)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(date" in plan and "hashpartitioning(date" not in plan
