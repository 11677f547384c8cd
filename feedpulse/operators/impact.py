"""Impact of single days: calendar events against ordinary days, and whom a drop in users hit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import age_band, array_median, gender_label, safe_ratio, ts_ntz
from feedpulse.operators.anomaly import MAD_SCALE
from feedpulse.operators.report import complete_dates

EVENT_METRICS = ("total_users", "new_users", "day1_retention", "views", "likes", "ctr", "messages")
DAY_SECONDS = 86400


def daily_figures(spark: SparkSession, ud: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per date: users, new users, their return on the next day, views, likes, CTR and messages.

    ``ud`` holds all user-days from ``start`` to ``end``. The last date has no
    next day, so its day-1 retention is NULL.
    """
    user = Window.partitionBy("user_id")
    days = ud.select("date", "views", "likes", "messages", F.min("date").over(user).alias("first"),
                     F.lead("date").over(user.orderBy("date")).alias("next"))
    is_new = F.col("first") == F.col("date")
    daily = days.groupBy("date").agg(
        F.count("*").alias("total_users"), F.count_if(is_new).alias("new_users"),
        F.count_if(is_new & (F.col("next") == F.date_add("date", 1))).alias("returned"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.sum("messages").alias("messages"))
    counts = ("total_users", "new_users", "returned", "views", "likes", "messages")
    dense = complete_dates(spark, daily, start, end, {c: "bigint" for c in counts})
    kept = F.when(F.col("date") < F.lit(end), safe_ratio("returned", "new_users"))
    return dense.withColumn("day1_retention", kept).withColumn("ctr", safe_ratio("likes", "views"))


def event_effect(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every event date's figures beside the median of earlier same-weekday dates outside all events.

    Windows hold the dates of one metric and weekday.
    """
    days = calendar.where("start_date <= end_date").select(
        "event_id", "kind", "title", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    in_event = days.select("date").distinct().withColumn("in_event", F.lit(True))
    # Event days are bounded by the calendar's ranges, so broadcasting them is safe.
    marked = daily.join(F.broadcast(in_event), "date", "left")
    long = marked.select("date", "in_event", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in EVENT_METRICS
    ])).alias("figure")).select("date", "in_event", "figure.*")
    earlier = Window.partitionBy("metric", F.weekday("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    ordinary = F.collect_list(F.when(F.col("in_event").isNull(), F.col("value"))).over(earlier)
    compared = long.withColumn("ordinary", ordinary).withColumn("baseline_median", array_median("ordinary"))
    return compared.join(F.broadcast(days), "date").select(
        "event_id", "kind", "title", "date", "metric", "value", "baseline_median",
        F.size("ordinary").cast("long").alias("baseline_days"),
        safe_ratio(F.col("value") - F.col("baseline_median"), "baseline_median").alias("change"))


def _profile_groups() -> Column:
    """Each row's own profile values as (dimension, value), with 'all' first."""
    groups = {"all": F.lit(""), "gender": gender_label("gender"), "age_group": age_band("age"),
              **{c: F.col(c) for c in ("os", "source", "country", "city")}}
    return F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in groups.items()])


def drop_by_group(events: DataFrame, start: dt.datetime, end: dt.datetime, window: int, threshold: float) -> DataFrame:
    """Distinct users per profile value from ``start`` to ``end`` against the same hours of ``window`` earlier days.

    The span lasts a day at most; ``end`` is excluded. Days on which a value has
    no user count 0. A hot value is spread over its users before it is counted.
    """
    seconds = int((end - start).total_seconds())
    if not 0 < seconds <= DAY_SECONDS:
        raise ValueError("the span must be longer than nothing and at most one day")
    before = F.timestamp_diff("SECOND", F.col("time"), ts_ntz(start))
    ago = F.ceil(before / DAY_SECONDS)
    hours = events.withColumn("ago", ago).where(
        F.col("ago").between(0, window) & (F.col("ago") * DAY_SECONDS - before < seconds))
    users = (hours.select("ago", "user_id", F.explode(_profile_groups()).alias("group"))
             .select("ago", "user_id", "group.*").distinct())
    daily = users.groupBy("dimension", "value", "ago").agg(F.count("user_id").alias("users"))
    earlier = F.collect_list(F.when(F.col("ago") > 0, F.col("users").cast("double")))
    groups = daily.groupBy("dimension", "value").agg(
        F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("users"))), F.lit(0)).alias("users"), earlier.alias("seen"))
    counts = groups.withColumn("counts", F.concat("seen", F.array_repeat(F.lit(0.0), window - F.size("seen"))))
    counts = counts.withColumn("expected", array_median("counts"))
    apart = F.transform("counts", lambda n: F.abs(n - F.col("expected")))
    width = threshold * MAD_SCALE * array_median(apart)
    bounds = counts.withColumn("lower_bound", F.col("expected") - width).withColumn("upper_bound", F.col("expected") + width)
    status = (F.when(F.col("users") < F.col("lower_bound"), "below")
              .when(F.col("users") > F.col("upper_bound"), "above").otherwise("normal"))
    lost = bounds.withColumn("status", status).withColumn("lost_users", F.col("expected") - F.col("users"))
    # One window over all groups: one row per profile value, however many users there are.
    total = F.max(F.when(F.col("dimension") == "all", F.col("lost_users"))).over(Window.partitionBy())
    return lost.select("dimension", "value", "users", "expected", "lower_bound", "upper_bound", "status", "lost_users",
                       F.when(total > 0, F.col("lost_users") / total).alias("loss_share"))
