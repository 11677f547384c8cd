"""Physical plans: relational jobs stay JVM-side, filters reach the scan, no single-partition funnels."""

import pytest

from feedpulse.plans import cohorts, dashboard, report
from feedpulse.operators import warehouse as wh
from feedpulse.plans.defaults import LOG_END, LOG_START
from feedpulse.sources import Tables
from feedpulse.sources.logs import feed_events, sent_messages

RELATIONAL = [report.dau, report.new_users, report.dau_by_source, dashboard.feed_kpis, dashboard.kpi_breakdown,
              cohorts.cohort_matrix, cohorts.weekly_lifecycle, cohorts.first_touch, cohorts.user_activity_hourly]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_in_relational_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_date_range_reaches_the_scan(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(wh.fact_daily_feed(feed_events(t.feed, LOG_START, LOG_END)))
    assert "PushedFilters: [In(action, [like,view]), IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "ReadSchema: struct<user_id:bigint,post_id:bigint,action:string,time:timestamp_ntz>" in plan


def test_heavy_aggregations_do_not_funnel_into_one_partition(spark, sf001):
    t = Tables(spark, sf001)
    feed_ev, msg_ev = feed_events(t.feed, LOG_START, LOG_END), sent_messages(t.messages, LOG_START, LOG_END)
    for df in (wh.fact_daily_posts(feed_ev), wh.fact_daily_messenger(msg_ev),
               wh.app_daily_activity(feed_ev, msg_ev, wh.dim_users(feed_ev, msg_ev, LOG_END), LOG_END)):
        assert "SinglePartition" not in _plan(df)


def test_pinned_post_is_partially_aggregated(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(wh.fact_daily_posts(feed_events(t.feed, LOG_START, LOG_END)))
    # Two aggregation levels, each with a map-side partial aggregate before its exchange.
    assert plan.count("HashAggregate") >= 4 and plan.count("Exchange hashpartitioning") >= 2


def test_cube_join_is_not_forced_to_broadcast(spark, sf001):
    # The user dimension grows with users: the cube leaves its join strategy to AQE.
    t = Tables(spark, sf001)
    feed_ev, msg_ev = feed_events(t.feed, LOG_START, LOG_END), sent_messages(t.messages, LOG_START, LOG_END)
    logical = wh.app_daily_activity(feed_ev, msg_ev, wh.dim_users(feed_ev, msg_ev, LOG_END), LOG_END)
    assert "broadcast" not in logical._jdf.queryExecution().analyzed().toString().lower()
