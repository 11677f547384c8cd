"""Audience lifecycle: hourly user activity and weekly new, retained and gone users.

Weekly flows work on distinct user-weeks. Whether a user was also active the
week before or after comes from ``lag``/``lead`` over that user's own weeks
(a partition per user, at most one row per week); the weekly totals are then
plain aggregations. Cumulative counts per audience run over the weeks of one
audience, which is bounded by the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import safe_ratio

PROFILE_6 = ("gender", "age", "os", "source", "country", "city")


def user_activity_hourly(feed_ev: DataFrame, msg_ev: DataFrame) -> DataFrame:
    """Per user and hour: segment, profile (earliest feed row, else earliest
    message; ties to the greatest values), posts, views, likes, ctr, messages,
    distinct receivers."""
    neg_time = F.lit(0) - F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("time"))
    profile = F.struct(neg_time.alias("t"), *[F.col(c) for c in PROFILE_6])
    f = feed_ev.groupBy("user_id", F.date_trunc("hour", "time").alias("hour")).agg(
        F.max(profile).alias("fp"), F.count_distinct("post_id").alias("posts"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))
    m = msg_ev.groupBy("user_id", F.date_trunc("hour", "time").alias("hour")).agg(
        F.max(profile).alias("mp"), F.count("*").alias("messages"),
        F.count_distinct("receiver_id").alias("receivers"))
    both = f.join(m, ["user_id", "hour"], "full")
    p = F.coalesce(F.col("fp"), F.col("mp"))
    seg = (F.when(F.col("fp").isNotNull() & F.col("mp").isNotNull(), "both")
           .when(F.col("fp").isNotNull(), "feed").otherwise("messenger"))
    zero = F.lit(0).cast("bigint")
    return both.select(
        "user_id", F.col("hour").cast("timestamp_ntz").alias("hour"), seg.alias("segment"),
        *[p.getField(c).alias(c) for c in PROFILE_6],
        F.coalesce("posts", zero).alias("posts"), F.coalesce("views", zero).alias("views"),
        F.coalesce("likes", zero).alias("likes"), safe_ratio("likes", "views").alias("ctr"),
        F.coalesce("messages", zero).alias("messages"), F.coalesce("receivers", zero).alias("receivers"))


def user_weeks(events: DataFrame) -> DataFrame:
    """Distinct (user_id, week) with week the Monday of the event date."""
    return events.select("user_id", F.to_date(F.date_trunc("week", "date")).alias("week")).distinct()


def weekly_flow(weeks: DataFrame) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy("week")
    marked = weeks.select(
        "user_id", "week",
        (F.lag("week").over(w) == F.date_sub("week", 7)).alias("was_active"),
        F.coalesce(F.lead("week").over(w) == F.date_add("week", 7), F.lit(False)).alias("stays"))
    marked = marked.withColumn("was_active", F.coalesce("was_active", F.lit(False)))
    present = marked.groupBy("week").agg(
        F.count_if(~F.col("was_active")).alias("new_users"),
        F.count_if("was_active").alias("retained_users"))
    gone = (marked.where(~F.col("stays")).groupBy(F.date_add("week", 7).alias("week"))
            .agg(F.count("*").alias("gone")))
    out = present.join(gone, "week", "left")
    return out.select("week", "new_users", "retained_users",
                      (-F.coalesce(F.col("gone"), F.lit(0))).cast("bigint").alias("gone_users"))


AUDIENCES = ("feed", "messenger", "both", "feed_only", "messenger_only")


def weekly_lifecycle(feed_weeks: DataFrame, msg_weeks: DataFrame) -> DataFrame:
    rows = (feed_weeks.select("user_id", "week", F.lit(True).alias("f"), F.lit(False).alias("m"))
            .unionByName(msg_weeks.select("user_id", "week", F.lit(False).alias("f"), F.lit(True).alias("m"))))
    uw = rows.groupBy("user_id", "week").agg(F.bool_or("f").alias("f"), F.bool_or("m").alias("m"))
    member = F.array(
        F.when(F.col("f"), F.lit("feed")), F.when(F.col("m"), F.lit("messenger")),
        F.when(F.col("f") & F.col("m"), F.lit("both")), F.when(F.col("f") & ~F.col("m"), F.lit("feed_only")),
        F.when(F.col("m") & ~F.col("f"), F.lit("messenger_only")))
    memberships = (uw.select("user_id", "week", F.explode(member).alias("audience"))
                   .where(F.col("audience").isNotNull()))
    first = F.min("week").over(Window.partitionBy("audience", "user_id"))
    flagged = memberships.withColumn("is_new", F.col("week") == first)
    weekly = flagged.groupBy("audience", "week").agg(
        F.count("*").alias("members"), F.count_if("is_new").alias("new_users"))
    # One partition per audience, one row per week: bounded by the number of weeks.
    w = Window.partitionBy("audience").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    earlier_new = F.coalesce(F.sum("new_users").over(w), F.lit(0))
    retained = F.col("members") - F.col("new_users")
    return weekly.select(
        "audience", "week", F.col("new_users").cast("bigint"), retained.cast("bigint").alias("retained_users"),
        F.when(earlier_new == 0, F.lit(0)).otherwise(-(earlier_new - retained)).cast("bigint").alias("gone_users"))
