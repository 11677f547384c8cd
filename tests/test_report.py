"""Daily report sections against their reference SQL, plus their laws."""

import pytest

from feedpulse.plans import report as jobs

from conftest import assert_same, rows_of

CASES = [
    (jobs.dau, jobs.DAILY_ACTIVE_USERS_SQL),
    (jobs.new_users, jobs.NEW_USERS_SQL),
    (jobs.daily_activity, jobs.DAILY_ACTIVITY_SQL),
    (jobs.retention_counts, jobs.RETENTION_COUNTS_SQL),
    (jobs.returning_share, jobs.RETURNING_SHARE_SQL),
    (jobs.feed_per_user, jobs.FEED_PER_USER_SQL),
    (jobs.messenger_summary, jobs.MESSENGER_SUMMARY_SQL),
    (jobs.dau_by_source, jobs.DAU_BY_SOURCE_SQL),
    (jobs.source_mix, jobs.SOURCE_MIX_SQL),
    (jobs.period_overlay, jobs.PERIOD_OVERLAY_SQL),
    (jobs.retention_summary, jobs.RETENTION_SUMMARY_SQL),
    (jobs.week_over_week, jobs.WEEK_OVER_WEEK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_dau_segments_partition_total(spark, sf001):
    for row in jobs.dau(spark, sf001).collect():
        assert row.total_users == row.feed_only_users + row.messenger_only_users + row.both_services_users


def test_dau_by_source_sums_to_dau(spark, sf001):
    by_source = jobs.dau_by_source(spark, sf001).groupBy("date").sum("total_users").collect()
    daily = {r.date: r.total_users for r in jobs.dau(spark, sf001).collect()}
    for row in by_source:
        assert daily[row["date"]] == row["sum(total_users)"]


def test_retention_summary_shape(spark, sf001):
    rows = jobs.retention_summary(spark, sf001).collect()
    assert 0 < len(rows) <= 8
    assert sum(r.is_best for r in rows) == 1 and sum(r.is_worst for r in rows) == 1
    for r in rows:
        assert 0.0 <= r.d7 <= 1.0


def test_week_over_week_metrics(spark, sf001):
    rows = {r.metric: r for r in jobs.week_over_week(spark, sf001).collect()}
    assert {"total_users", "new_app_users", "views", "ctr", "avg_posts", "senders"} <= set(rows)
    dau = {r.date: r for r in jobs.dau(spark, sf001).collect()}
    import datetime as dt
    assert rows["total_users"].current == dau[dt.date(2026, 4, 5)].total_users


def test_period_overlay(spark, sf001):
    rows = rows_of(jobs.period_overlay(spark, sf001))
    assert len(rows) == 14
    assert sum(1 for r in rows if r[3]) == 2


def test_export_csv_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "dau_csv")
    written = jobs.export_dau_csv(spark, sf001, out_dir=out)
    files = [p for p in (tmp_path / "dau_csv").iterdir() if p.name.endswith(".csv")]
    assert len(files) == 1
    text = files[0].read_text(encoding="utf-8").splitlines()
    assert text[0] == "date,total_users,feed_only_users,messenger_only_users,both_services_users"
    assert len(text) == 15
    assert [r.date for r in written.collect()] == sorted(r.date for r in written.collect())


def test_daily_app_report(spark, sf001):
    rows = jobs.daily_app_report(spark, sf001).collect()
    sections = {r.section for r in rows}
    assert sections == {"users", "new_users", "activity", "retention", "feed", "messenger", "sources"}
    by_metric = {r.metric: r for r in rows}
    assert by_metric["share_returning"].value == jobs.returning_share(spark, sf001).first().returning_share
    for source in ("ads", "organic"):
        assert abs(sum(by_metric[f"share_{mix}_{source}"].value for mix in ("feed_only", "messenger_only", "both")) - 1) < 1e-9
    assert by_metric["ctr"].display_text.split(" ")[0].endswith("%")
    for r in rows:
        if r.change is not None:
            assert r.direction == ("up" if r.change > 0 else "down" if r.change < 0 else "flat")
            assert "WoW" in r.display_text


def test_daily_app_report_equals_its_sections(spark, sf001):
    from feedpulse.operators import report as ops

    composed = ops.daily_report(jobs.week_over_week(spark, sf001), jobs.retention_summary(spark, sf001),
                                jobs.source_mix(spark, sf001), jobs.returning_share(spark, sf001))
    assert rows_of(jobs.daily_app_report(spark, sf001)) == rows_of(composed)
