"""Cohorts, lifecycle and dashboard KPIs: reference SQL, hand-worked cases and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import lifecycle
from feedpulse.plans import cohorts as jobs
from feedpulse.plans import dashboard

from conftest import assert_same

CASES = [
    (jobs.first_touch, jobs.FIRST_TOUCH_SQL),
    (jobs.service_activity, jobs.SERVICE_ACTIVITY_SQL),
    (jobs.audience_profile, jobs.AUDIENCE_PROFILE_SQL),
    (jobs.first_day_user_metrics, jobs.FIRST_DAY_USER_METRICS_SQL),
    (jobs.cohort_matrix, jobs.COHORT_MATRIX_SQL),
    (jobs.weekly_flow, jobs.WEEKLY_FLOW_SQL),
    (dashboard.messenger_kpis, dashboard.MESSENGER_KPIS_SQL),
    (dashboard.feed_kpis, dashboard.FEED_KPIS_SQL),
    (dashboard.app_kpis, dashboard.APP_KPIS_SQL),
    (dashboard.kpi_breakdown, dashboard.KPI_BREAKDOWN_SQL),
    (dashboard.kpi_trend, dashboard.KPI_TREND_SQL),
    (jobs.weekly_lifecycle, jobs.WEEKLY_LIFECYCLE_SQL),
    (jobs.user_activity_hourly, jobs.USER_ACTIVITY_HOURLY_SQL),
    (jobs.rolling_retention, jobs.ROLLING_RETENTION_SQL),
    (jobs.cohort_comparison, jobs.COHORT_COMPARISON_SQL),
    (jobs.first_day_comparison, jobs.FIRST_DAY_COMPARISON_SQL),
    (jobs.segment_retention, jobs.SEGMENT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def _weeks(spark):
    w1, w2, w3 = dt.date(2026, 1, 5), dt.date(2026, 1, 12), dt.date(2026, 1, 19)
    rows = [("A", w1), ("A", w2), ("A", w3), ("B", w1), ("B", w3), ("C", w2)]
    ids = {"A": 1, "B": 2, "C": 3}
    return spark.createDataFrame([(ids[u], w) for u, w in rows], "user_id long, week date")


def test_weekly_flow_case(spark):
    out = [tuple(r)[1:] for r in sorted(lifecycle.weekly_flow(_weeks(spark)).collect())]
    assert out == [(2, 0, 0), (1, 1, -1), (1, 1, -1)]


def test_weekly_lifecycle_case(spark):
    w = _weeks(spark)
    empty = w.where(F.lit(False))
    out = lifecycle.weekly_lifecycle(w, empty).where(F.col("audience") == "feed").orderBy("week").collect()
    assert [(r.new_users, r.retained_users, r.gone_users) for r in out] == [(2, 0, 0), (1, 1, -1), (0, 2, -1)]


def test_rolling_retention_laws(spark, sf001):
    rows = sorted(jobs.rolling_retention(spark, sf001).collect(), key=lambda r: r.day)
    assert [r.day for r in rows] == list(range(15))
    assert rows[0].target_share == 1.0
    shares = [r.target_share for r in rows]
    assert all(a >= b for a, b in zip(shares, shares[1:]))


def test_cohort_comparison_grid(spark, sf001):
    rows = jobs.cohort_comparison(spark, sf001).collect()
    assert len(rows) == 24 * 7
    day0 = [r for r in rows if r.lifetime == 0 and r.measure == "retention"][0]
    assert day0.target_value == 1.0


def test_first_day_comparison_measures(spark, sf001):
    rows = {r.measure: r for r in jobs.first_day_comparison(spark, sf001).collect()}
    assert set(rows) == {"users", "posts", "views", "likes", "ctr", "posts_per_user", "views_per_user",
                         "likes_per_user"}
    users = jobs.first_day_user_metrics(spark, sf001).count()
    assert rows["users"].target_value == users


def test_segment_retention(spark, sf001):
    out = jobs.segment_retention(spark, sf001)
    dims = {r.dimension for r in out.select("dimension").distinct().collect()}
    assert dims <= {"gender", "os", "country", "city"} and "os" in dims
    assert out.where(F.col("dimension") == "city").select("value").distinct().count() <= 3
    zero = out.where((F.col("lifetime") == 0) & F.col("target_retention").isNotNull()).collect()
    assert all(r.target_retention == 1.0 for r in zero)


def test_user_activity_hourly(spark, sf001):
    out = jobs.user_activity_hourly(spark, sf001)
    assert out.select("user_id", "hour").distinct().count() == out.count()
    segs = {r.segment for r in out.select("segment").distinct().collect()}
    assert segs <= {"feed", "messenger", "both"}


def test_app_kpis_and_breakdown(spark, sf001):
    kp = dashboard.app_kpis(spark, sf001)
    assert kp.count() == 91
    breakdown = dashboard.kpi_breakdown(spark, sf001)
    per_dim = {r.dimension: r["sum(users)"] for r in breakdown.groupBy("dimension").sum("users").collect()}
    assert len(set(per_dim.values())) == 1 and len(per_dim) == 7


def test_kpi_trend(spark, sf001):
    out = dashboard.kpi_trend(spark, sf001)
    assert out.count() == 5 * 30


def test_first_day_metrics_read_no_later_rows(spark, sf0001):
    plan = jobs.first_day_user_metrics(spark, sf0001, dt.date(2026, 3, 13))._jdf.queryExecution().executedPlan().toString()
    assert "2026-03-14" in plan and "Window" not in plan
