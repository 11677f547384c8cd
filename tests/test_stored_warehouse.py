"""A warehouse kept up to date night by night equals one built at once, and builds only what changed."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same, rows_of
from pyspark.sql import functions as F

from feedpulse.operators import cohorts
from feedpulse.operators import user_history as history
from feedpulse.operators import warehouse as wh
from feedpulse.plans import dashboard, etl
from feedpulse.sources import Tables
from feedpulse.sources.ledger import Ledger
from feedpulse.sources.logs import feed_events, sent_messages

START, END = dt.date(2026, 1, 5), dt.date(2026, 1, 14)
LATE = dt.date(2026, 1, 8)


@pytest.fixture(scope="module")
def states(spark, sf0001, tmp_path_factory):
    """The logs of three nights: until the 12th, with the next two days, and with late, changed and removed rows."""
    tables = Tables(spark, sf0001)
    logs = {"feed_actions": tables.feed.where(F.col("time") < "2026-01-15"), "message_actions": tables.messages.where(F.col("time") < "2026-01-15")}
    day = F.to_date("time")
    # Made up for the test: everyone's first views on one day arrive late, one day loses its messages.
    changes = {"feed_actions": lambda rows: rows.where((day != LATE) | (F.col("user_id") % 2 == 0)), "message_actions": lambda rows: rows}
    last = {"feed_actions": lambda rows: rows, "message_actions": lambda rows: rows.where(day != dt.date(2026, 1, 6))}
    roots = []
    for name, cut, edit in (("first", "2026-01-13", changes), ("second", "2026-01-15", changes), ("third", "2026-01-15", last)):
        root = str(tmp_path_factory.mktemp(name))
        for table, rows in logs.items():
            edit[table](rows.where(F.col("time") < cut)).coalesce(1).write.parquet(f"{root}/{table}.parquet")
        roots.append(root)
    return roots


def versions(spark, base):
    return {date: entry.version for date, entry in Ledger(spark, base).entries().items() if date is not None}


def test_nightly_loads_equal_one_full_load(spark, states, tmp_path):
    nightly, full = str(tmp_path / "nightly"), str(tmp_path / "full")
    etl.load_changed_dates(spark, Tables(spark, states[0]), nightly, START, dt.date(2026, 1, 12))
    etl.user_history(spark, nightly, dt.date(2026, 1, 12))
    before = versions(spark, nightly)

    etl.load_changed_dates(spark, Tables(spark, states[1]), nightly, START, END)
    after = versions(spark, nightly)
    assert {d for d in after if after[d] != before.get(d)} == {dt.date(2026, 1, 13), END}
    etl.user_history(spark, nightly, END)

    etl.load_changed_dates(spark, Tables(spark, states[2]), nightly, START, END)
    last = versions(spark, nightly)
    assert {d for d in last if last[d] != after[d]} == {LATE, dt.date(2026, 1, 6)}
    etl.load_changed_dates(spark, Tables(spark, states[2]), nightly, START, END)
    assert versions(spark, nightly) == last

    tables = Tables(spark, states[2])
    etl.load_changed_dates(spark, tables, full, START, END)
    for name in etl.SOURCES:
        assert rows_of(etl.stored_table(spark, nightly, name, START, END)) == rows_of(etl.stored_table(spark, full, name, START, END))
    users = etl.user_history(spark, nightly, END)
    assert rows_of(users) == rows_of(etl.user_history(spark, full, END).select(users.columns))
    feed_ev, msg_ev = feed_events(tables.feed, START, END), sent_messages(tables.messages, START, END)
    assert rows_of(history.first_touches(users)) == rows_of(cohorts.first_touch(feed_ev, msg_ev))
    assert rows_of(history.latest_profiles(users, END)) == rows_of(wh.dim_users(feed_ev, msg_ev, END))


def test_log_rows_are_shuffled_once_for_each_daily_table(spark, sf0001):
    tables = Tables(spark, sf0001)
    for name, rows in etl._facts(feed_events(tables.feed, START, END), sent_messages(tables.messages, START, END)).items():
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1, name


def test_a_new_day_reads_no_older_days(spark, tmp_path):
    rows = [(dt.date(2026, 1, d), u, dt.date(2026, 1, d)) for d in range(5, 9) for u in range(d)]
    touch = F.lit(None).cast("struct<time:timestamp_ntz,no_source:boolean,source:string>")
    frame = spark.createDataFrame(rows, "date date, user_id bigint, messenger_since date").withColumns(
        {"feed_touch": touch, "sent_touch": touch, "profile": F.lit(None).cast("struct<time:timestamp_ntz,age:int>")})
    frame.write.partitionBy("date").parquet(str(tmp_path / "days"))
    days = spark.read.parquet(str(tmp_path / "days"))
    history.merged_history(days.where("date < '2026-01-08'"), None, [], []).write.parquet(str(tmp_path / "known"))
    merged = history.merged_history(days, spark.read.parquet(str(tmp_path / "known")), [dt.date(2026, 1, 8)], [])
    # Long paths of temporary folders stay whole in the plan.
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan" in line and "/days]" in line]
    assert len(scans) == 1 and "= 2026-01-08)" in scans[0].split("PartitionFilters")[1]
    assert rows_of(merged) == rows_of(history.merged_history(days, None, [], []))


def test_range_without_rows(spark, states, tmp_path):
    base = str(tmp_path / "empty")
    day = dt.date(2025, 1, 1)
    assert etl.load_changed_dates(spark, Tables(spark, states[0]), base, day, day)
    assert etl.user_history(spark, base, day).count() == 0
    assert etl.stored_table(spark, base, "fact_daily_feed", day, day).count() == 0


def test_dashboard_equals_figures_from_the_logs(spark, sf001, tmp_path):
    """Served a second time from the same warehouse, after an earlier day."""
    base = str(tmp_path / "warehouse")
    dashboard.product_dashboard(spark, sf001, dt.date(2026, 4, 3), base)
    assert_same(dashboard.product_dashboard(spark, sf001, warehouse_dir=base), dashboard.PRODUCT_DASHBOARD_SQL, sf001)


def test_dashboard_of_the_first_day(spark, sf001):
    rows = dashboard.product_dashboard(spark, sf001, dt.date(2026, 1, 5)).where("dimension = 'all'").collect()
    figures = {(r["tab"], r["metric"]): (r["value"], r["previous_value"]) for r in rows}
    assert len(figures) == 28 and figures["app", "total_users"][0] == figures["app", "new_users"][0] > 0
    assert figures["app", "retention_7d"] == (None, None) and all(previous is None for _, previous in figures.values())
