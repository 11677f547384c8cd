"""Dashboard KPIs: daily ratios of sums over the warehouse facts and cubes.

Ratios are taken after summing, so they roll up correctly across segments.
Seven-day retention divides users at lifetime exactly 7 by the users who were
new seven days earlier; the earlier count comes from a join on the shifted
date of a per-date table, which is bounded by the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import age_band, date_spine, gender_label, safe_ratio


def _retention(daily: DataFrame, new_col: str, day7_col: str) -> DataFrame:
    earlier = daily.select(F.date_add("date", 7).alias("date"), F.col(new_col).alias("_new_7_ago"))
    return (daily.join(earlier, "date", "left")
            .withColumn("retention_7d", safe_ratio(day7_col, "_new_7_ago")).drop("_new_7_ago"))


def _densify(spark: SparkSession, daily: DataFrame, start: dt.date, end: dt.date, counts: list[str]) -> DataFrame:
    out = date_spine(spark, start, end).join(daily, "date", "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def app_kpis(spark: SparkSession, cube: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    counts = ["total_users", "feed_only_users", "messenger_only_users", "both_services_users",
              "new_users_lifetime_0", "users_lifetime_7d", "new_users_7_days_ago", "views", "likes",
              "messages_sent"]
    daily = cube.where(F.col("date").between(start, as_of)).groupBy("date").agg(
        *[F.sum(c).alias(c) for c in counts])
    daily = _densify(spark, daily, start, as_of, counts)
    return daily.select(
        "date", "total_users", "feed_only_users", "messenger_only_users", "both_services_users",
        F.col("new_users_lifetime_0").alias("new_users"),
        safe_ratio("users_lifetime_7d", "new_users_7_days_ago").alias("retention_7d"),
        safe_ratio("likes", "views").alias("ctr"),
        safe_ratio("messages_sent", "total_users").alias("messages_per_user"))


def feed_kpis(spark: SparkSession, facts: DataFrame, feed_ev: DataFrame, start: dt.date,
              as_of: dt.date) -> DataFrame:
    """``facts`` are fact_daily_feed rows over all history up to as_of."""
    first = F.min("date").over(Window.partitionBy("user_id"))
    rows = facts.withColumn("lifetime", F.datediff(F.col("date"), first))
    daily = rows.groupBy("date").agg(
        F.count("*").alias("feed_users"),
        F.count_if(F.col("lifetime") == 0).alias("new_users"),
        F.count_if(F.col("lifetime") == 7).alias("day7_users"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.sum("posts").alias("user_posts"),
        F.avg("avg_view_to_like_seconds").alias("avg_view_to_like_seconds"))
    # Distinct posts per date, in two levels so a hot post is one partial row per task.
    posts = (feed_ev.select("date", "post_id").distinct()
             .groupBy("date").agg(F.count("*").alias("unique_posts")))
    counts = ["feed_users", "new_users", "day7_users", "unique_posts", "views", "likes", "user_posts"]
    daily = _densify(spark, daily.join(posts, "date", "left"), start - dt.timedelta(days=7), as_of, counts)
    daily = _retention(daily, "new_users", "day7_users").where(F.col("date").between(start, as_of))
    return daily.select(
        "date", "feed_users", "new_users", "retention_7d", "unique_posts", "views", "likes",
        safe_ratio("likes", "views").alias("ctr"),
        safe_ratio("likes", "unique_posts").alias("likes_per_post"),
        safe_ratio("user_posts", "feed_users").alias("posts_per_user"),
        safe_ratio("views", "feed_users").alias("views_per_user"),
        safe_ratio("likes", "feed_users").alias("likes_per_user"),
        "avg_view_to_like_seconds")


def messenger_kpis(spark: SparkSession, facts: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """``facts`` are fact_daily_messenger rows over all history up to as_of."""
    first = F.min("date").over(Window.partitionBy("user_id"))
    rows = facts.withColumn("lifetime", F.datediff(F.col("date"), first))
    daily = rows.groupBy("date").agg(
        F.count_if(F.col("messages_sent") > 0).alias("senders"),
        F.count_if(F.col("messages_received") > 0).alias("receivers"),
        F.count_if(F.col("lifetime") == 0).alias("new_users"),
        F.count_if(F.col("lifetime") == 7).alias("day7_users"),
        F.sum("messages_sent").alias("messages"),
        F.avg("avg_time_between_messages_sent").alias("avg_time_between_messages_sent"))
    daily = _densify(spark, daily, start - dt.timedelta(days=7), as_of,
                     ["senders", "receivers", "new_users", "day7_users", "messages"])
    daily = _retention(daily, "new_users", "day7_users").where(F.col("date").between(start, as_of))
    return daily.select(
        "date", "senders", "receivers", "new_users", "retention_7d",
        safe_ratio("receivers", "senders").alias("receiver_sender_ratio"),
        "messages", safe_ratio("messages", "senders").alias("messages_per_sender"),
        "avg_time_between_messages_sent")


BREAKDOWN_DIMENSIONS = ("gender", "age_group", "os", "source", "country", "city", "source_os")


def kpi_breakdown(ud: DataFrame, dims: DataFrame) -> DataFrame:
    """One day's figures per dimension value; ``ud`` is that day's user-day rows."""
    rows = ud.join(dims, "user_id", "left")
    source_os = F.concat_ws(" / ", F.coalesce(F.col("source"), F.lit("NULL")),
                            F.coalesce(F.col("os"), F.lit("NULL")))
    pairs = F.array(
        F.struct(F.lit("gender").alias("dimension"), gender_label("gender").alias("value")),
        F.struct(F.lit("age_group").alias("dimension"), age_band("age").alias("value")),
        F.struct(F.lit("os").alias("dimension"), F.col("os").alias("value")),
        F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
        F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value")),
        F.struct(F.lit("city").alias("dimension"), F.col("city").alias("value")),
        F.struct(F.lit("source_os").alias("dimension"), source_os.alias("value")))
    long = rows.select("is_feed", "is_messenger", "views", "likes", "messages",
                       F.explode(pairs).alias("d")).select("d.dimension", "d.value", "*").drop("d")
    out = long.groupBy("dimension", "value").agg(
        F.count("*").alias("users"), F.count_if("is_feed").alias("feed_users"),
        F.count_if("is_messenger").alias("messenger_users"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.sum("messages").alias("messages"))
    return out.select("dimension", "value", "users", "feed_users", "messenger_users", "views", "likes",
                      safe_ratio("likes", "views").alias("ctr"), "messages")


TREND_METRICS = ("dau", "views", "likes", "ctr", "messages")


def kpi_trend(spark: SparkSession, ud: DataFrame, data_start: dt.date, as_of: dt.date,
              days: int = 30) -> DataFrame:
    """Per metric and date of the last ``days``: value, value ``days`` earlier, and the
    change against seven days earlier. Dates before ``data_start`` are 0 (ctr NULL)."""
    span_start = as_of - dt.timedelta(days=2 * days - 1)
    daily = ud.where(F.col("date").between(span_start, as_of)).groupBy("date").agg(
        F.count("*").alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.sum("messages").alias("messages"))
    dense = date_spine(spark, span_start, as_of).join(daily, "date", "left").select(
        "date", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("dau", "views", "likes", "messages")])
    dense = dense.withColumn("ctr", safe_ratio("likes", "views"))
    long = dense.select("date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in TREND_METRICS])).alias("kv")
    ).select("kv.metric", "date", "kv.value")
    # Dense dates per metric, so row offsets are day offsets; each partition is
    # one metric's 2 x days rows.
    w = Window.partitionBy("metric").orderBy("date")
    week_ago = F.lag("value", 7).over(w)
    out = long.select(
        "metric", "date", "value", F.lag("value", days).over(w).alias("previous_value"),
        F.when(week_ago != 0, (F.col("value") - week_ago) / week_ago).alias("wow_change"))
    return out.where(F.col("date").between(as_of - dt.timedelta(days=days - 1), as_of))
