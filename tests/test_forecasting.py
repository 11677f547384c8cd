"""Forecasting: series against reference SQL, model fits on planted series, backtest laws."""

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.functions.forecast_models import ets_level, fit_predict
from feedpulse.operators import forecast as fc
from feedpulse.plans import forecasting as jobs

from conftest import assert_same


@pytest.mark.parametrize("job,sql", [(jobs.daily_series, jobs.DAILY_SERIES_SQL),
                                     (jobs.weekday_profile, jobs.WEEKDAY_PROFILE_SQL),
                                     (jobs.seasonal_grid, jobs.SEASONAL_GRID_SQL)],
                         ids=["daily_series", "weekday_profile", "seasonal_grid"])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_ets_matches_brute_force():
    rng = np.random.default_rng(0)
    y = 100 + np.cumsum(rng.normal(0, 3, 60))
    alpha, level, _ = ets_level(y)
    grid = np.linspace(0.01, 0.99, 9801)
    best = None
    for a in grid:
        lv, sse = y[0], 0.0
        for v in y[1:]:
            sse += (v - lv) ** 2
            lv += a * (v - lv)
        if best is None or sse < best[0]:
            best = (sse, a, lv)
    assert abs(alpha - best[1]) < 0.01
    assert abs(level - best[2]) / abs(best[2]) < 1e-3


def _planted(n=90, seed=1):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    flag = (t % 7 == 4).astype(float)
    y = 1000 + 12 * t + 150 * flag + rng.normal(0, 20, n)
    return y, flag


@pytest.mark.parametrize("family,trend,damping,penalty", [
    ("dlt", "linear", 0.8, "fixed_ridge"), ("dlt", "linear", 0.8, "auto_ridge"), ("dlt", "linear", 0.8, "lasso"),
    ("lgt", None, None, None), ("ktr", None, None, None)])
def test_planted_trend_beats_naive(family, trend, damping, penalty):
    y, flag = _planted()
    train, test = y[:83], y[83:]
    fit = fit_predict(train, flag[:83, None], flag[83:, None], family, trend, damping, penalty, seed=3)
    naive = np.full(7, train[-1])
    assert np.all(np.isfinite(fit.prediction))
    assert np.all(fit.lower <= fit.prediction) and np.all(fit.prediction <= fit.upper)
    assert np.mean(np.abs(fit.prediction - test)) < np.mean(np.abs(naive - test))


def test_fit_ets_rows(spark, sf001):
    rows = jobs.fit_ets(spark, sf001).collect()
    assert len(rows) == 14
    assert {r.date for r in rows} == {dt.date(2026, 4, 5) + dt.timedelta(days=h) for h in range(1, 8)}
    assert all(0.01 <= r.alpha <= 0.99 and r.prediction > 0 for r in rows)


def test_backtest_laws(spark, sf001):
    preds = jobs.forecast_backtest(spark, sf001)
    assert preds.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    folds = preds.groupBy("series", "config_id", "fold").agg(
        F.min("date").alias("first"), F.first("train_end").alias("train_end"),
        F.first("train_start").alias("train_start"), F.count("*").alias("n")).collect()
    assert len(folds) == 2 * 24 * 9
    for r in folds:
        assert r.train_end == r.first - dt.timedelta(days=1) and r.n == 7
    rolling = preds.where(F.col("config_id") == 2).select("fold", "train_start", "train_end").distinct().collect()
    assert all((r.train_end - r.train_start).days == 27 for r in rolling)


def test_forecast_last_week_laws(spark, sf001):
    rows = jobs.forecast_last_week(spark, sf001).collect()
    assert len(rows) == 14
    for series in ("users", "actions"):
        part = [r for r in rows if r.series == series]
        assert all(r.lower <= r.prediction <= r.upper and r.prediction > 0 for r in part)
        smape = np.mean([2 * abs(r.actual - r.prediction) / (abs(r.actual) + abs(r.prediction)) for r in part])
        assert smape <= 0.25


def test_correlations(spark, sf001):
    rows = jobs.metric_correlations(spark, sf001).collect()
    assert len(rows) == 3 * 25
    diag = [r for r in rows if r.col_a == r.col_b]
    assert all(abs(r.coefficient - 1) < 1e-9 for r in diag if r.coefficient is not None)


def test_tau_b_small():
    x = np.array([1.0, 2.0, 3.0, 4.0])
    y = np.array([1.0, 3.0, 2.0, 4.0])
    assert abs(fc._tau_b(x, y) - (4 / 6)) < 1e-12


def test_segment_forecast(spark, sf001):
    rows = jobs.segment_forecast(spark, sf001).toPandas()
    assert not rows.duplicated(["series", "dimension", "value", "date"]).any()
    whole = rows[rows.dimension == "all"].sort_values(["series", "date"])
    daily = jobs.daily_series(spark, sf001).where("date > '2026-03-29'").orderBy("date").toPandas()
    assert whole.actual.tolist() == daily.actions.tolist() + daily.users.tolist()
    fitted = rows[rows.status == "ok"]
    assert ((0 <= fitted.lower) & (fitted.lower <= fitted.prediction) & (fitted.prediction <= fitted.upper)).all()
    assert rows[rows.status == "too_short"].prediction.isna().all()
    fitted = fitted.assign(error=2 * (fitted.actual - fitted.prediction).abs() / (fitted.actual + fitted.prediction))
    series = fitted.groupby(["series", "dimension", "value"], dropna=False).agg({"error": "mean", "actual": "mean"})
    assert (series.xs("all", level="dimension").error <= 0.25).all()
    assert (series[series.actual >= 100].error <= 0.4).all()


def test_segments_start_on_their_first_date(spark):
    """Made-up counts: one series long enough, one too short, one that begins after the fit."""
    as_of = dt.date(2026, 2, 10)
    days = [("city", name, as_of + dt.timedelta(days=ago), 5, 3)
            for name, ago in (("old", -27), ("old", 0), (None, -26), ("later", 1))]
    frame = spark.createDataFrame(days, "dimension string, value string, date date, actions long, users long")
    out = fc.segment_forecast(frame, as_of, as_of + dt.timedelta(days=2)).collect()
    assert {(r.value, r.status) for r in out} == {("old", "ok"), (None, "too_short")} and len(out) == 28
    assert [r.actual for r in sorted(out, key=lambda r: r.date) if r.value == "old" and r.series == "users"] == [0, 0] + [None] * 5


def test_local_global_trend_recovers_a_planted_series():
    """Each value exceeds the last by half its square root."""
    values = [100.0]
    for _ in range(67):
        values.append(values[-1] + 0.5 * values[-1] ** 0.5)
    fit = fit_predict(np.array(values[:60]), np.zeros((60, 0)), np.zeros((8, 0)), "lgt", None, None, None)
    assert np.allclose(fit.prediction, values[60:], rtol=0.01)


def test_local_global_trend_needs_positive_values():
    fit = fit_predict(np.array([5.0, 0, 4, 6]), np.zeros((4, 0)), np.zeros((2, 0)), "lgt", None, None, None)
    assert np.isnan(fit.prediction).all()


def test_backtest_reports_series_too_short_to_fit(spark):
    first = dt.date(2026, 1, 5)
    flags = [False] * len(fc.FLAGS)
    rows = [("new", first + dt.timedelta(days=day), 3.0, 1, *flags) for day in range(26, 35)]
    columns = ", ".join(["series string, date date, value double, day_of_week int", *[f"{c} boolean" for c in fc.FLAGS]])
    configs = spark.createDataFrame([(1, "dlt", "linear", 0.8, None, [], "expanding")],
                                    "config_id long, family string, global_trend string, damping double, penalty string, "
                                    "regressors array<string>, backtest_window string")
    out = fc.backtest(spark.createDataFrame(rows, columns), configs, first, 35).collect()
    assert len(out) == 7 and all(r.prediction is None and r.actual == 3.0 for r in out)


def test_segments_count_a_user_once_under_each_value(spark):
    """Made-up rows: a user who changes the city within a day, a NULL city, and a user in both logs."""
    day = dt.date(2026, 1, 5)
    feed = spark.createDataFrame([(day, 1, "A"), (day, 1, "A"), (day, 1, "B"), (day, 2, None), (day, 2, None), (day, 2, "A")],
                                 "date date, user_id long, city string")
    messages = spark.createDataFrame([(day, 1, "A")], feed.schema)
    days = fc.segment_days(feed, messages, ("city",))
    assert {(r.dimension, r.value): (r.actions, r.users) for r in days.collect()} == {
        ("all", ""): (7, 3), ("city", "A"): (4, 3), ("city", "B"): (1, 1), ("city", None): (2, 1)}
    # Users are told apart before they are counted under their values, not under every dimension again.
    assert not re.search(r"hashpartitioning\(dimension[^)]*user_id", days._jdf.queryExecution().executedPlan().toString())
