"""Forecasting over many daily series: series building, backtests, fits and scores.

The series table is long: (series, date, value, calendar flags). Backtests
replicate each series row once per model configuration (exploded from the small
settings table) and per fold whose window holds the row; ``applyInPandas`` fits
one (series, configuration, fold) group per call; a group is one series'
training window plus its test week, so it is bounded by the series length.
Scores, leaderboards and tuning are plain aggregations of the predictions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import date_spine
from feedpulse.functions.forecast_models import bic, ets_level, fit_predict

FLAGS = ("is_weekend", "is_friday", "is_flashmob", "is_ads_company", "is_drop_down")
EVENT_KINDS = {"is_flashmob": "flashmob", "is_ads_company": "ads_company", "is_drop_down": "drop_down"}
SERIES = ("actions", "users")


def calendar_flags(spark: SparkSession, calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per date: ISO weekday, weekend and Friday flags, and one flag per event kind."""
    days = calendar.select("kind", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    events = days.groupBy("date").agg(*[F.bool_or(F.col("kind") == k).alias(c) for c, k in EVENT_KINDS.items()])
    dow = (F.weekday("date") + 1).cast("int")
    # Event days are bounded by the calendar's ranges, so broadcasting them is safe.
    out = date_spine(spark, start, end).join(F.broadcast(events), "date", "left")
    return out.select("date", dow.alias("day_of_week"), (dow >= 6).alias("is_weekend"), (dow == 5).alias("is_friday"),
                      *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in EVENT_KINDS])


def daily_series(spark: SparkSession, feed_ev: DataFrame, msg_ev: DataFrame, calendar: DataFrame,
                 start: dt.date, end: dt.date) -> DataFrame:
    """actions = feed rows + messages; users = distinct feed users + distinct senders."""
    f = feed_ev.groupBy("date").agg(F.count("*").alias("fa"), F.count_distinct("user_id").alias("fu"))
    m = msg_ev.groupBy("date").agg(F.count("*").alias("ma"), F.count_distinct("user_id").alias("mu"))
    flags = calendar_flags(spark, calendar, start, end)
    out = flags.join(f, "date", "left").join(m, "date", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "date", (F.coalesce("fa", z) + F.coalesce("ma", z)).alias("actions"),
        (F.coalesce("fu", z) + F.coalesce("mu", z)).alias("users"), "day_of_week", *FLAGS)


def series_long(daily: DataFrame) -> DataFrame:
    return daily.select("date", "day_of_week", *FLAGS, F.explode(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value")) for s in SERIES])).alias("kv")
    ).select("kv.series", "date", "kv.value", "day_of_week", *FLAGS)


def weekday_profile(long: DataFrame) -> DataFrame:
    any_event = F.col("is_flashmob") | F.col("is_ads_company") | F.col("is_drop_down")
    rows = (long.select("series", "day_of_week", "value", F.lit(False).alias("excluding_events"))
            .unionByName(long.where(~any_event).select("series", "day_of_week", "value",
                                                     F.lit(True).alias("excluding_events"))))
    return rows.groupBy("series", "day_of_week", "excluding_events").agg(
        F.count("*").alias("days"), F.avg("value").alias("mean"), F.median("value").alias("median"))


def seasonal_grid(long: DataFrame, first: dt.date, period: int = 7) -> DataFrame:
    block = F.floor(F.datediff("date", F.lit(first)) / period).cast("int")
    return long.groupBy("series", block.alias("block"), "day_of_week").agg(F.median("value").alias("value"))


CORR_COLUMNS = ("actions", "users", "is_weekend", "is_friday", "is_flashmob")


def _tau_b(x: np.ndarray, y: np.ndarray) -> float:
    dx = np.sign(x[:, None] - x[None, :])
    dy = np.sign(y[:, None] - y[None, :])
    iu = np.triu_indices(len(x), 1)
    s = float((dx * dy)[iu].sum())
    n0 = len(iu[0])
    tx = float((dx[iu] == 0).sum())
    ty = float((dy[iu] == 0).sum())
    den = np.sqrt((n0 - tx) * (n0 - ty))
    return s / den if den > 0 else float("nan")


def metric_correlations(daily: DataFrame, cols=CORR_COLUMNS, by: tuple[str, ...] = ()) -> DataFrame:
    """Pearson, Spearman (Pearson on midranks) and Kendall tau-b for every ordered pair.

    Each group is one daily frame (one row per day), so its size is bounded by
    the number of days; ``by`` lists keys when many frames are scored at once.
    """
    schema = T.StructType([*[T.StructField(k, daily.schema[k].dataType) for k in by],
                           T.StructField("method", T.StringType()), T.StructField("col_a", T.StringType()),
                           T.StructField("col_b", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    frame = daily.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
    if not by:
        frame = frame.withColumn("_frame", F.lit(0))
    keys = list(by) or ["_frame"]

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        data = {c: pdf[c].to_numpy(float) for c in cols}
        ranks = {c: pd.Series(v).rank(method="average").to_numpy(float) for c, v in data.items()}
        out = []
        key_vals = [pdf[k].iloc[0] for k in by]
        for a in cols:
            for b in cols:
                xa, xb = data[a], data[b]
                const = np.ptp(xa) == 0 or np.ptp(xb) == 0
                pear = float("nan") if const else float(np.corrcoef(xa, xb)[0, 1])
                spear = float("nan") if const else float(np.corrcoef(ranks[a], ranks[b])[0, 1])
                kend = float("nan") if const else _tau_b(xa, xb)
                for method, v in (("pearson", pear), ("spearman", spear), ("kendall", kend)):
                    out.append((*key_vals, method, a, b, None if np.isnan(v) else v))
        return pd.DataFrame(out, columns=schema.fieldNames())

    return frame.groupBy(*keys).applyInPandas(fn, schema)


# ---------------------------------------------------------------------------
# Fitting and backtesting
# ---------------------------------------------------------------------------

CONFIG_COLS = ("config_id", "family", "global_trend", "damping", "penalty", "regressors")

_PRED_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("config_id", T.LongType()),
    T.StructField("fold", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("train_start", T.DateType()), T.StructField("train_end", T.DateType()),
    T.StructField("actual", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
])


def _config_of(pdf: pd.DataFrame) -> dict:
    row = pdf.iloc[0]
    regs = row["regressors"]
    regs = [] if regs is None else [str(r) for r in list(regs)]
    damping = row["damping"]
    return {"family": row["family"], "global_trend": row["global_trend"],
            "damping": None if damping is None or pd.isna(damping) else float(damping),
            "penalty": row["penalty"], "regressors": regs}


def _fit_group(pdf: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Fit on rows with ``is_train`` and predict the others (sorted by date).

    With under three days to fit, predictions are NULL.
    """
    pdf = pdf.sort_values("date")
    cfg = _config_of(pdf)
    train = pdf[pdf.is_train]
    test = pdf[~pdf.is_train]
    if test.empty:
        return pd.DataFrame(columns=_PRED_SCHEMA.fieldNames())
    if len(train) < 3:
        return pd.DataFrame({
            "series": pdf.series.iloc[0], "config_id": int(pdf.config_id.iloc[0]), "fold": int(pdf.fold.iloc[0]),
            "date": test.date.to_numpy(), "train_start": train.date.min() if len(train) else None,
            "train_end": train.date.max() if len(train) else None, "actual": test.value.to_numpy(float),
            "prediction": None, "lower": None, "upper": None})
    regs = cfg["regressors"]
    x = train[regs].to_numpy(float) if regs else np.zeros((len(train), 0))
    xf = test[regs].to_numpy(float) if regs else np.zeros((len(test), 0))
    fit = fit_predict(train.value.to_numpy(float), x, xf, cfg["family"], cfg["global_trend"], cfg["damping"],
                      cfg["penalty"], seed=seed)
    return pd.DataFrame({
        "series": pdf.series.iloc[0], "config_id": int(pdf.config_id.iloc[0]),
        "fold": int(pdf.fold.iloc[0]), "date": test.date.to_numpy(),
        "train_start": train.date.iloc[0], "train_end": train.date.iloc[-1],
        "actual": test.value.to_numpy(float), "prediction": fit.prediction,
        "lower": fit.lower, "upper": fit.upper})


def config_rows(configs: DataFrame) -> list[dict]:
    """The model configurations as plain dicts (a small, fixed settings table)."""
    return [r.asDict() for r in configs.select(*CONFIG_COLS, "backtest_window").orderBy("config_id").collect()]


def with_configs(rows: DataFrame, configs: DataFrame) -> DataFrame:
    """Each row once per model configuration, the parallel unit of fitting.

    The settings rows become literal structs that every row explodes, so the
    replication needs no join.
    """
    literal = []
    for c in config_rows(configs):
        literal.append(F.struct(
            F.lit(int(c["config_id"])).cast("long").alias("config_id"), F.lit(c["family"]).alias("family"),
            F.lit(c["global_trend"]).cast("string").alias("global_trend"),
            F.lit(c["damping"]).cast("double").alias("damping"), F.lit(c["penalty"]).cast("string").alias("penalty"),
            F.array(*[F.lit(r) for r in (c["regressors"] or [])]).cast("array<string>").alias("regressors"),
            F.lit(c["backtest_window"]).cast("string").alias("backtest_window")))
    if not literal:
        raise ValueError("no model configurations")
    out = rows.withColumn("_cfg", F.explode(F.array(*literal)))
    return out.select(*rows.columns, *[F.col(f"_cfg.{c}").alias(c) for c in (*CONFIG_COLS, "backtest_window")])


def fold_count(n_days: int, min_train: int = 28, step: int = 7, horizon: int = 7) -> int:
    return max(0, (n_days - min_train - horizon) // step + 1)


def backtest(long: DataFrame, configs: DataFrame, first: dt.date, n_days: int, min_train: int = 28,
             step: int = 7, horizon: int = 7, seed: int = 42) -> DataFrame:
    """Expanding and rolling folds: fold k tests the ``horizon`` days from
    first + min_train + step * k; rolling configurations train on the
    ``min_train`` days before the test window, expanding ones on all earlier days."""
    folds = fold_count(n_days, min_train, step, horizon)
    if folds == 0:
        return long.sparkSession.createDataFrame([], _PRED_SCHEMA)
    idx = F.datediff("date", F.lit(first))
    rows = with_configs(long, configs)
    k_lo = F.greatest(F.lit(0), F.ceil((idx - (min_train + horizon - 1)) / step).cast("int"))
    k_hi_roll = F.least(F.lit(folds - 1), F.floor((idx - 0) / step).cast("int"))
    k_hi = F.when(F.col("backtest_window") == "rolling", k_hi_roll).otherwise(F.lit(folds - 1))
    rows = rows.withColumn("fold", F.explode(F.sequence(k_lo, F.greatest(k_lo, k_hi)))).where(
        F.col("fold") <= k_hi)
    test_start = min_train + step * F.col("fold")
    rows = rows.withColumn("is_train", idx < test_start).where(idx < test_start + horizon)
    rows = rows.where(~((F.col("backtest_window") == "rolling") & (idx < test_start - min_train)))
    out = rows.groupBy("series", "config_id", "fold").applyInPandas(lambda p: _fit_group(p, seed), _PRED_SCHEMA)
    return out.drop("lower", "upper")


_FULL_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("config_id", T.LongType()),
    T.StructField("date", T.DateType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("bic", T.DoubleType()), T.StructField("actual", T.DoubleType()),
])


def fit_and_forecast(history: DataFrame, future: DataFrame, configs: DataFrame, seed: int = 42) -> DataFrame:
    """Fit every configuration on each series' history and predict the ``future`` dates.

    ``history`` and ``future`` are long tables with the calendar flags; future
    rows may carry actual values, which are returned beside the predictions.
    """
    rows = (history.withColumn("is_train", F.lit(True))
            .unionByName(future.withColumn("is_train", F.lit(False))))
    rows = with_configs(rows, configs)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        cfg_ = _config_of(pdf)
        train, test = pdf[pdf.is_train], pdf[~pdf.is_train]
        regs = cfg_["regressors"]
        x = train[regs].to_numpy(float) if regs else np.zeros((len(train), 0))
        xf = test[regs].to_numpy(float) if regs else np.zeros((len(test), 0))
        y = train.value.to_numpy(float)
        fit = fit_predict(y, x, xf, cfg_["family"], cfg_["global_trend"], cfg_["damping"], cfg_["penalty"], seed=seed)
        return pd.DataFrame({"series": pdf.series.iloc[0], "config_id": int(pdf.config_id.iloc[0]),
                             "date": test.date.to_numpy(), "prediction": fit.prediction, "lower": fit.lower,
                             "upper": fit.upper, "bic": bic(y, fit.fitted, fit.params),
                             "actual": test.value.to_numpy(float)})

    return rows.groupBy("series", "config_id").applyInPandas(fn, _FULL_SCHEMA)


def fit_ets(long: DataFrame, last: dt.date, horizon: int = 7) -> DataFrame:
    """Level-only smoothing per series: alpha and a flat forecast for ``horizon`` days."""
    schema = T.StructType([T.StructField("series", T.StringType()), T.StructField("date", T.DateType()),
                           T.StructField("alpha", T.DoubleType()), T.StructField("prediction", T.DoubleType())])

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        alpha, level, _ = ets_level(pdf.value.to_numpy(float))
        dates = [last + dt.timedelta(days=h) for h in range(1, horizon + 1)]
        return pd.DataFrame({"series": pdf.series.iloc[0], "date": dates, "alpha": alpha, "prediction": level})

    return long.select("series", "date", "value").groupBy("series").applyInPandas(fn, schema)


def naive_scale(long: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per (series, config, fold): mean squared one-step naive error on the training window."""
    diffs = long.select("series", "date", F.pow(F.col("value") - F.lag("value").over(
        Window.partitionBy("series").orderBy("date")), 2).alias("d2"))
    windows = predictions.select("series", "config_id", "fold", "train_start", "train_end").distinct()
    spans = windows.select("series", "config_id", "fold",
                           F.explode(F.sequence(F.date_add("train_start", 1), "train_end")).alias("date"))
    return spans.join(diffs, ["series", "date"]).groupBy("series", "config_id", "fold").agg(
        F.avg("d2").alias("naive_mse"))


def score(predictions: DataFrame, long: DataFrame, by: tuple[str, ...] = ("series", "config_id")) -> DataFrame:
    """MSE, MAE, RMSSE, MAPE, SMAPE, WMAPE and WSMAPE of predictions against actuals; NULL predictions don't count."""
    predictions = predictions.where("prediction is not null")
    scale = naive_scale(long, predictions)
    p = predictions.join(scale, ["series", "config_id", "fold"], "left")
    a, f = F.col("actual"), F.col("prediction")
    err = F.abs(a - f)
    return p.groupBy(*by).agg(
        F.count("*").alias("points"), F.countDistinct("fold").alias("folds"),
        F.avg(F.pow(a - f, 2)).alias("mse"), F.avg(err).alias("mae"),
        F.sqrt(F.avg(F.pow(a - f, 2) / F.col("naive_mse"))).alias("rmsse"),
        F.avg(F.when(a != 0, err / F.abs(a))).alias("mape"),
        F.avg(F.when((F.abs(a) + F.abs(f)) > 0, 2 * err / (F.abs(a) + F.abs(f)))).alias("smape"),
        (F.sum(err) / F.sum(F.abs(a))).alias("wmape"),
        (F.sum(2 * err) / F.sum(F.abs(a) + F.abs(f))).alias("wsmape"))


# ---------------------------------------------------------------------------
# Forecasts by segment
# ---------------------------------------------------------------------------

LEAST_DAYS = 28
SEGMENT_FORECAST_SCHEMA = ("series string, dimension string, value string, date date, actual double, prediction double, "
                           "lower double, upper double, status string")


def segment_days(feed_ev: DataFrame, msg_ev: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """actions and users per date for the whole app (dimension 'all') and every value of the ``by`` columns.

    A user's rows of one date and log meet in one task, which counts the user once
    under each of their values. What leaves it are sums by value and date, so a hot
    value is spread over its users and no task holds users under every dimension.
    """
    rows = feed_ev.select("date", "user_id", *by, F.lit("feed").alias("log")).unionByName(
        msg_ev.select("date", "user_id", *by, F.lit("messages").alias("log")))
    day = ["date", "log", "user_id"]
    # Nearly always one profile for each user, date and log.
    profiles = rows.repartition(*day).groupBy(*day, *by).agg(F.count("*").alias("actions")).groupBy(*day).agg(
        F.collect_list(F.struct(*by, "actions")).alias("profiles"))
    zero, user = F.lit(0).cast("long"), F.col("user_id").isNotNull().cast("long")

    def counted(dimension: str, value: Column, actions: Column, users: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"), actions.alias("actions"), users.alias("users"))

    def under(dimension: str) -> list[Column]:
        """The actions of every profile under its value, and the user once under each distinct value."""
        return [F.transform("profiles", lambda p: counted(dimension, p[dimension], p["actions"], zero)),
                F.transform(F.array_distinct(F.col(f"profiles.{dimension}")), lambda value: counted(dimension, value, zero, user))]

    everyone = F.aggregate("profiles", zero, lambda total, p: total + p["actions"])
    segments = F.concat(F.array(counted("all", F.lit(""), everyone, user)), *[part for c in by for part in under(c)])
    long = profiles.select("date", F.explode(segments).alias("segment")).select("date", "segment.*")
    return long.groupBy("dimension", "value", "date").agg(F.sum("actions").alias("actions"), F.sum("users").alias("users"))


def segment_forecast(days: DataFrame, as_of: dt.date, known_until: dt.date, damping: float = 0.8, horizon: int = 7,
                     seed: int = 42) -> DataFrame:
    """Forecast every segment's series by a damped local trend over a linear one, fitted through ``as_of``.

    A series starts on its first date; later dates without rows are 0. Segments
    not seen by ``as_of`` have no rows, and series under 28 dates have no
    forecast but the status 'too_short'. Actuals end at ``known_until``.
    """
    last = as_of + dt.timedelta(days=horizon)
    # One row per series: its length is bounded by the days, not by rows or users.
    found = days.where(F.col("date") <= F.lit(last)).select("dimension", "value", "date", F.explode(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("count")) for s in SERIES])).alias("s")
    ).groupBy("s.series", "dimension", "value").agg(
        F.min("date").alias("first"), F.map_from_entries(F.collect_list(F.struct("date", "s.count"))).alias("seen"))
    dates = F.sequence("first", F.lit(last))
    dense = found.where(F.col("first") <= F.lit(as_of)).select(
        "series", "dimension", "value", "first",
        F.transform(dates, lambda d: F.coalesce(F.element_at("seen", d), F.lit(0.0))).alias("counts"))
    future = [as_of + dt.timedelta(days=n + 1) for n in range(horizon)]

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                counts = np.asarray(row.counts, dtype=float)
                history, actual = counts[:-horizon], counts[-horizon:]
                out = pd.DataFrame({"series": row.series, "dimension": row.dimension, "value": row.value, "date": future})
                out["actual"] = [count if day <= known_until else None for day, count in zip(future, actual)]
                if len(history) < LEAST_DAYS:
                    yield out.assign(prediction=None, lower=None, upper=None, status="too_short")
                    continue
                model = fit_predict(history, np.zeros((len(history), 0)), np.zeros((horizon, 0)), "dlt", "linear",
                                    damping, None, seed=seed)
                yield out.assign(prediction=np.maximum(model.prediction, 0), lower=np.maximum(model.lower, 0),
                                 upper=np.maximum(model.upper, 0), status="ok")

    # The series are few bytes but take long to fit, so they are dealt by cores instead of by size.
    dealt = dense.repartition(dense.sparkSession.sparkContext.defaultParallelism, "dimension", "value", "series")
    return dealt.mapInPandas(fit, SEGMENT_FORECAST_SCHEMA)
