"""Data quality: required columns, row reasons, quarantine and column profiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import SENTINEL_BEFORE, ts_ntz
from feedpulse.operators.quantiles import exact_quantiles
from feedpulse.sources.logs import FEED_ACTIONS

FEED_REQUIRED = ("user_id", "post_id", "action", "time")
MESSAGE_REQUIRED = ("user_id", "receiver_id", "time")


class ValidationError(RuntimeError):
    """A batch failed its checks; nothing was loaded."""


def require_columns(columns: Iterable[str], required: Iterable[str], name: str) -> None:
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise ValidationError(f"{name} lacks required columns {missing}")


def feed_reason() -> Column:
    t = F.col("time")
    return (F.when(t.isNull(), "null_time").when(t < ts_ntz(SENTINEL_BEFORE), "sentinel_time")
            .when(F.col("action").isNull() | ~F.col("action").isin(*FEED_ACTIONS), "bad_action")
            .otherwise("ok"))


def message_reason() -> Column:
    t = F.col("time")
    return (F.when(t.isNull(), "null_time").when(t < ts_ntz(SENTINEL_BEFORE), "sentinel_time")
            .when(F.col("receiver_id").isNull(), "null_receiver").otherwise("ok"))


def reason_counts(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Rows per (log, reason). Reads only the columns the rules need."""
    f = feed.select(F.lit("feed").alias("log"), feed_reason().alias("reason"))
    m = msgs.select(F.lit("message").alias("log"), message_reason().alias("reason"))
    return f.unionByName(m).groupBy("log", "reason").agg(F.count("*").alias("rows"))


def check_batch(counts: DataFrame, logs=("feed", "message")) -> list:
    """Raise unless every log has at least one 'ok' row; returns the count rows."""
    rows = counts.collect()
    for log in logs:
        if not any(r.log == log and r.reason == "ok" and r.rows > 0 for r in rows):
            raise ValidationError(f"the {log} log has no valid row")
    return rows


def quarantine_rows(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Rows of either log that are not 'ok', in one schema with their reason."""
    f = feed.select(F.lit("feed").alias("log"), feed_reason().alias("reason"), "user_id", "post_id", "action",
                    F.lit(None).cast("long").alias("receiver_id"), "time")
    m = msgs.select(F.lit("message").alias("log"), message_reason().alias("reason"), "user_id",
                    F.lit(None).cast("long").alias("post_id"), F.lit(None).cast("string").alias("action"),
                    "receiver_id", "time")
    return f.unionByName(m).where(F.col("reason") != "ok")


# ---------------------------------------------------------------------------
# Column profile
# ---------------------------------------------------------------------------

_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def profile(df: DataFrame, numeric: Iterable[str] | None = None, exact: bool = True) -> DataFrame:
    """Per column: counts, nulls, distinct values, typed range, most frequent value,
    and for numeric columns mean, sample SD, zeros, negatives and quartiles;
    plus the table's repeated-row count on every row.

    Value frequencies come from one ``groupBy(column, value)`` over the unpivoted
    table; the most frequent value is found with two aggregations (the top count,
    then the smallest value having it), and quartiles are exact order statistics
    found from the same value counts by range buckets, so no task holds a whole
    column. ``exact=False`` takes approximate quartiles instead.
    """
    fields = df.schema.fields
    numeric = list(numeric) if numeric is not None else [
        f.name for f in fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]
    typed = []
    for f in fields:
        c = F.col(f.name)
        if isinstance(f.dataType, _NUMERIC):
            key = F.struct(c.cast("double").alias("n"), F.lit(None).cast("string").alias("s"),
                           F.lit(None).cast("timestamp_ntz").alias("t"))
            text = c.cast("string")
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            key = F.struct(F.lit(None).cast("double").alias("n"), F.lit(None).cast("string").alias("s"),
                           c.cast("timestamp_ntz").alias("t"))
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        else:
            key = F.struct(F.lit(None).cast("double").alias("n"), c.cast("string").alias("s"),
                           F.lit(None).cast("timestamp_ntz").alias("t"))
            text = c.cast("string")
        typed.append(F.struct(F.lit(f.name).alias("column_name"), key.alias("k"), text.alias("text"),
                              c.isNull().alias("is_null")))
    long = df.select(F.explode(F.array(*typed)).alias("v")).select("v.column_name", "v.k", "v.text", "v.is_null")
    freq = long.groupBy("column_name", "k", "text", "is_null").agg(F.count("*").alias("cnt"))
    values = freq.where(~F.col("is_null"))
    summary = freq.groupBy("column_name").agg(
        F.sum(F.when(~F.col("is_null"), F.col("cnt")).otherwise(0)).alias("non_null"),
        F.sum(F.when(F.col("is_null"), F.col("cnt")).otherwise(0)).alias("nulls"),
        F.count_if(~F.col("is_null")).alias("distinct_values"),
        F.min_by("text", F.when(~F.col("is_null"), F.col("k"))).alias("min_value"),
        F.max_by("text", F.when(~F.col("is_null"), F.col("k"))).alias("max_value"))
    top_count = values.groupBy("column_name").agg(F.max("cnt").alias("top_count"))
    top = (values.join(F.broadcast(top_count), "column_name").where(F.col("cnt") == F.col("top_count"))
           .groupBy("column_name", "top_count").agg(F.min_by("text", "k").alias("top_value")))
    stats = []
    for name in numeric:
        c = F.col(name).cast("double")
        stats.append(F.struct(
            F.lit(name).alias("column_name"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
            F.count_if(c == 0).alias("zeros"), F.count_if(c < 0).alias("negatives")))
    numeric_rows = None
    if stats:
        moments = (df.agg(*[s.alias(f"c{i}") for i, s in enumerate(stats)])
                   .select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(stats))])).alias("x"))
                   .select("x.column_name", "x.mean", "x.std", "x.zeros", "x.negatives"))
        counts = values.where(F.col("column_name").isin(*numeric)).select(
            "column_name", F.col("k.n").alias("v"), "cnt")
        if exact:
            q = exact_quantiles(counts, ["column_name"], [0.25, 0.5, 0.75])
        else:
            q = counts.groupBy("column_name").agg(
                F.percentile_approx("v", [0.25, 0.5, 0.75], 10000).alias("_q")).select(
                "column_name", F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75)]), "_q")
                                         ).alias("z")).select("column_name", F.col("z.0").alias("p"),
                                                              F.col("z._q").cast("double").alias("q"))
        quartiles = q.groupBy("column_name").agg(
            *[F.max(F.when(F.abs(F.col("p") - p) < 1e-9, F.col("q"))).alias(n)
              for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
        numeric_rows = moments.join(quartiles, "column_name", "left")
    dup = df.groupBy(*df.columns).agg(F.count("*").alias("n")).agg(
        (F.sum("n") - F.count("*")).alias("duplicate_rows"))
    out = summary.join(top, "column_name", "left")
    if numeric_rows is not None:
        out = out.join(F.broadcast(numeric_rows), "column_name", "left")
    # One copy of the single repeated-row count per column name, joined by name.
    dup = dup.select(F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name"), "duplicate_rows")
    out = out.join(F.broadcast(dup), "column_name")
    return out.select("column_name", "non_null", "nulls", "distinct_values", "min_value", "max_value",
                      "top_value", F.coalesce("top_count", F.lit(0)).cast("bigint").alias("top_count"),
                      "mean", "std", F.col("zeros").cast("bigint"), F.col("negatives").cast("bigint"),
                      "q25", "q50", "q75", F.col("duplicate_rows").cast("bigint"))
