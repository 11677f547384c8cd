"""Forecasting jobs: daily series, profiles, correlations, model fits and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import as_date
from feedpulse.operators import forecast as fc
from feedpulse.plans.defaults import AS_OF, FORECAST_TRAIN_END, LOG_END, LOG_START
from feedpulse.session import apply_job_conf
from feedpulse.sources import Tables
from feedpulse.sources.logs import feed_events, sent_messages


def _daily(spark: SparkSession, t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    return fc.daily_series(spark, feed_events(t.feed, start, end), sent_messages(t.messages, start, end),
                           t.calendar, start, end)


def daily_series(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily actions and users with weekday and calendar-event flags."""
    apply_job_conf(spark)
    return _daily(spark, Tables(spark, root), LOG_START, as_date(as_of))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median of each series per weekday, with and without event days."""
    apply_job_conf(spark)
    return fc.weekday_profile(fc.series_long(_daily(spark, Tables(spark, root), LOG_START, LOG_END)))


def seasonal_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each series per seven-day block and weekday."""
    apply_job_conf(spark)
    long = fc.series_long(_daily(spark, Tables(spark, root), LOG_START, LOG_END))
    return fc.seasonal_grid(long, LOG_START).select("series", "block", "day_of_week", "value")


def metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson, Spearman and Kendall tau-b between the series and calendar flags."""
    apply_job_conf(spark)
    return fc.metric_correlations(_daily(spark, Tables(spark, root), LOG_START, LOG_END))


def _long(spark: SparkSession, t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    return fc.series_long(_daily(spark, t, start, end))


def _future(spark: SparkSession, t: Tables, start: dt.date, days: int) -> DataFrame:
    """Future dates with calendar flags and no values (event flags from the calendar, else false)."""
    flags = fc.calendar_flags(spark, t.calendar, start, start + dt.timedelta(days=days - 1))
    return flags.select(F.explode(F.array(*[F.lit(s) for s in fc.SERIES])).alias("series"), "date",
                        F.lit(None).cast("double").alias("value"), "day_of_week", *fc.FLAGS)


def fit_ets(spark: SparkSession, root: str, as_of: dt.date = AS_OF, horizon: int = 7) -> DataFrame:
    """Level-only exponential smoothing of each series with a flat forecast."""
    apply_job_conf(spark)
    as_of = as_date(as_of)
    return fc.fit_ets(_long(spark, Tables(spark, root), LOG_START, as_of), as_of, horizon)


def _fit_family(spark: SparkSession, root: str, family: str, as_of: dt.date, horizon: int) -> DataFrame:
    t = Tables(spark, root)
    as_of = as_date(as_of)
    configs = t.model_configs.where(F.col("family") == family)
    out = fc.fit_and_forecast(_long(spark, t, LOG_START, as_of),
                              _future(spark, t, as_of + dt.timedelta(days=1), horizon), configs)
    return out.select("series", "config_id", "date", "prediction", "lower", "upper", "bic")


def fit_lgt(spark: SparkSession, root: str, as_of: dt.date = AS_OF, horizon: int = 7) -> DataFrame:
    """Local and global trend models of each positive series, forecast ``horizon`` days.

    Series with a value of 0 or less have no forecast but the status 'not_positive'.
    """
    apply_job_conf(spark)
    status = F.when(F.col("prediction").isNull(), "not_positive").otherwise("ok")
    return _fit_family(spark, root, "lgt", as_of, horizon).withColumn("status", status)


def fit_dlt(spark: SparkSession, root: str, as_of: dt.date = AS_OF, horizon: int = 7) -> DataFrame:
    """Damped local trend models of each series, forecast ``horizon`` days."""
    apply_job_conf(spark)
    return _fit_family(spark, root, "dlt", as_of, horizon)


def fit_ktr(spark: SparkSession, root: str, as_of: dt.date = AS_OF, horizon: int = 7) -> DataFrame:
    """Kernel time-varying regression models of each series, forecast ``horizon`` days."""
    apply_job_conf(spark)
    return _fit_family(spark, root, "ktr", as_of, horizon)


def _backtest(spark: SparkSession, t: Tables, configs: DataFrame, min_train: int = 28, step: int = 7,
              horizon: int = 7) -> tuple[DataFrame, DataFrame]:
    long = _long(spark, t, LOG_START, LOG_END)
    n_days = (LOG_END - LOG_START).days + 1
    return fc.backtest(long, configs, LOG_START, n_days, min_train, step, horizon), long


def forecast_backtest(spark: SparkSession, root: str, min_train: int = 28, step: int = 7,
                      horizon: int = 7) -> DataFrame:
    """Expanding and rolling backtest predictions of every configuration."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    preds, _ = _backtest(spark, t, t.model_configs, min_train, step, horizon)
    return preds


def score_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Backtest error metrics per series and configuration."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    preds, long = _backtest(spark, t, t.model_configs)
    return fc.score(preds, long)


def _leaderboard(scores: DataFrame, configs: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    meta = configs.select("config_id", "name", "family", "global_trend", "damping", "penalty",
                          F.size("regressors").alias("regressor_count"), "backtest_window")
    board = scores.join(F.broadcast(meta), "config_id")
    if extra is not None:
        board = board.join(extra, ["series", "config_id"], "left")
    # One partition per series, one row per configuration: bounded by the configurations.
    rank = F.row_number().over(Window.partitionBy("series").orderBy(F.col("smape").asc_nulls_last(), "config_id"))
    return board.withColumn("rank", rank).withColumn("is_best", F.col("rank") == 1)


def select_model(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard of rolling-backtest configurations by SMAPE, with BIC."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    configs = t.model_configs.where(F.col("backtest_window") == "rolling")
    preds, long = _backtest(spark, t, configs)
    scores = fc.score(preds, long)
    full = fc.fit_and_forecast(long, _future(spark, t, LOG_END + dt.timedelta(days=1), 1), configs)
    bics = full.groupBy("series", "config_id").agg(F.first("bic").alias("bic"))
    board = _leaderboard(scores, configs, bics)
    return board.select("series", "rank", "config_id", "name", "family", "global_trend", "damping", "penalty",
                        "regressor_count", "smape", "mae", "rmsse", "bic", "is_best")


def tune_damping(spark: SparkSession, root: str, grid=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Damping factor of a linear damped-trend model with the lowest rolling-backtest SMAPE."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    schema = T.StructType([T.StructField("config_id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("family", T.StringType()), T.StructField("global_trend", T.StringType()),
                           T.StructField("damping", T.DoubleType()), T.StructField("penalty", T.StringType()),
                           T.StructField("regressors", T.ArrayType(T.StringType())),
                           T.StructField("backtest_window", T.StringType())])
    configs = spark.createDataFrame(
        [(i + 1, f"dlt_linear_damping_{d:.1f}", "dlt", "linear", float(d), None, [], "rolling")
         for i, d in enumerate(grid)], schema)
    preds, long = _backtest(spark, t, configs)
    scores = fc.score(preds, long).join(F.broadcast(configs.select("config_id", "damping")), "config_id")
    rank = F.row_number().over(Window.partitionBy("series").orderBy(F.col("smape").asc_nulls_last(), "damping"))
    ranked = scores.withColumn("rank", rank)
    return ranked.select("series", "damping", "smape", "mae", "rank", (F.col("rank") == 1).alias("is_best"))


def forecast_backtest_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every configuration backtested on both series, scored per fold and ranked by SMAPE."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    preds, long = _backtest(spark, t, t.model_configs)
    per_fold = fc.score(preds, long, ("series", "config_id", "fold"))
    fold_smape = per_fold.groupBy("series", "config_id").agg(
        F.sort_array(F.collect_list(F.struct("fold", "smape"))).alias("fold_smape"))
    scores = fc.score(preds, long)
    board = _leaderboard(scores, t.model_configs, fold_smape)
    return board.select("series", "rank", "config_id", "name", "family", "backtest_window", "folds", "smape",
                        "mae", "rmsse", "wmape", "wsmape", "fold_smape", "is_best")


def forecast_last_week(spark: SparkSession, root: str, train_end: dt.date = FORECAST_TRAIN_END,
                       horizon: int = 7, damping: float = 0.8, seed: int = 42) -> DataFrame:
    """Damped local trend over a linear global trend, trained through ``train_end``,
    predicting the next ``horizon`` days with 95% intervals beside the actuals."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    train_end = as_date(train_end)
    last = train_end + dt.timedelta(days=horizon)
    long = _long(spark, t, LOG_START, last)
    history = long.where(F.col("date") <= F.lit(train_end))
    future = long.where(F.col("date") > F.lit(train_end))
    configs = spark.createDataFrame(
        [(1, "dlt_linear", "dlt", "linear", float(damping), None, [], "expanding")],
        "config_id long, name string, family string, global_trend string, damping double, penalty string, "
        "regressors array<string>, backtest_window string")
    out = fc.fit_and_forecast(history, future, configs, seed)
    return out.select("series", "date", "actual", "prediction", "lower", "upper")


def segment_forecast(spark: SparkSession, root: str, as_of: dt.date = FORECAST_TRAIN_END) -> DataFrame:
    """Actions and users of the whole app and of every source, OS, country and city, forecast for seven days."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    as_of = as_date(as_of)
    days = fc.segment_days(feed_events(t.feed, LOG_START, LOG_END), sent_messages(t.messages, LOG_START, LOG_END),
                           ("source", "os", "country", "city"))
    return fc.segment_forecast(days, as_of, LOG_END)


# Reference SQL (DuckDB) of the daily series at the default as_of.
DAILY_SERIES_SQL = """
WITH f AS (SELECT CAST(time AS DATE) AS date, COUNT(*) AS fa, COUNT(DISTINCT user_id) AS fu FROM feed_actions
           WHERE action IN ('view', 'like') AND time >= TIMESTAMP '2026-01-05' AND time < TIMESTAMP '2026-04-06'
           GROUP BY 1),
m AS (SELECT CAST(time AS DATE) AS date, COUNT(*) AS ma, COUNT(DISTINCT user_id) AS mu FROM message_actions
      WHERE receiver_id IS NOT NULL AND time >= TIMESTAMP '2026-01-05' AND time < TIMESTAMP '2026-04-06' GROUP BY 1),
d AS (SELECT CAST(x AS DATE) AS date FROM generate_series(DATE '2026-01-05', DATE '2026-04-05', INTERVAL 1 DAY) t(x))
SELECT d.date, CAST(COALESCE(fa, 0) + COALESCE(ma, 0) AS BIGINT) AS actions,
       CAST(COALESCE(fu, 0) + COALESCE(mu, 0) AS BIGINT) AS users, CAST(isodow(d.date) AS INTEGER) AS day_of_week,
       isodow(d.date) >= 6 AS is_weekend, isodow(d.date) = 5 AS is_friday,
       EXISTS (SELECT 1 FROM calendar_events c WHERE c.kind = 'flashmob' AND d.date BETWEEN c.start_date AND c.end_date) AS is_flashmob,
       EXISTS (SELECT 1 FROM calendar_events c WHERE c.kind = 'ads_company' AND d.date BETWEEN c.start_date AND c.end_date) AS is_ads_company,
       EXISTS (SELECT 1 FROM calendar_events c WHERE c.kind = 'drop_down' AND d.date BETWEEN c.start_date AND c.end_date) AS is_drop_down
FROM d LEFT JOIN f ON f.date = d.date LEFT JOIN m ON m.date = d.date
"""

WEEKDAY_PROFILE_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
l AS (SELECT 'actions' AS series, date, CAST(actions AS DOUBLE) AS value, day_of_week,
             is_flashmob OR is_ads_company OR is_drop_down AS ev FROM s
      UNION ALL SELECT 'users', date, CAST(users AS DOUBLE), day_of_week, is_flashmob OR is_ads_company OR is_drop_down FROM s)
SELECT series, day_of_week, FALSE AS excluding_events, CAST(COUNT(*) AS BIGINT) AS days, AVG(value) AS mean,
       MEDIAN(value) AS median FROM l GROUP BY 1, 2
UNION ALL
SELECT series, day_of_week, TRUE, CAST(COUNT(*) AS BIGINT), AVG(value), MEDIAN(value) FROM l WHERE NOT ev GROUP BY 1, 2
"""

SEASONAL_GRID_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
l AS (SELECT 'actions' AS series, date, CAST(actions AS DOUBLE) AS value, day_of_week FROM s
      UNION ALL SELECT 'users', date, CAST(users AS DOUBLE), day_of_week FROM s)
SELECT series, CAST(FLOOR((date - DATE '2026-01-05') / 7) AS INTEGER) AS block, day_of_week, MEDIAN(value) AS value
FROM l GROUP BY 1, 2, 3
"""
