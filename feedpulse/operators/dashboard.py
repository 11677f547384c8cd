"""All dashboard figures of one day, overall and by profile, from stored daily facts.

Every active user-day and every earlier newcomer becomes one row of counters. One
aggregation over grouping sets adds them up for the whole app and for each profile
dimension; ratios are taken from the sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import age_band, gender_label, safe_ratio

DIMENSIONS = ("gender", "age_group", "os", "source", "country", "city")
_WEEK = dt.timedelta(days=7)


def _labelled(history: DataFrame) -> DataFrame:
    """Users with their profile labels and their first date in the feed, the messenger and the app."""
    feed = F.to_date("feed_touch.time")
    return history.select(
        "user_id", gender_label("profile.gender").alias("gender"), age_band("profile.age").alias("age_group"),
        *[F.col(f"profile.{c}").alias(c) for c in DIMENSIONS[2:]],
        F.least(feed, "messenger_since").alias("app_first"), feed.alias("feed_first"), F.col("messenger_since").alias("messenger_first"))


def _counted(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("long")


def _active(feed: DataFrame, messenger: DataFrame, users: DataFrame) -> DataFrame:
    """Counters of every user-day."""
    days = feed.select("date", "user_id", "views", "likes", "posts", F.col("avg_view_to_like_seconds").alias("reaction"),
                       F.lit(True).alias("in_feed")).join(
        messenger.select("date", "user_id", "messages_sent", "messages_received",
                         F.col("avg_time_between_messages_sent").alias("pause"), F.lit(True).alias("in_messenger")),
        ["date", "user_id"], "full")
    in_feed, in_messenger = F.col("in_feed").isNotNull(), F.col("in_messenger").isNotNull()
    lived = {tab: F.datediff("date", f"{tab}_first") for tab in ("app", "feed", "messenger")}
    used = {"app": F.lit(True), "feed": in_feed, "messenger": in_messenger}
    return days.join(users, "user_id").select(
        "date", *DIMENSIONS, "views", "likes", "posts", F.col("messages_sent").alias("messages"), "reaction", "pause",
        F.lit(1).alias("app_users"), in_feed.cast("long").alias("feed_users"), in_messenger.cast("long").alias("messenger_users"),
        (in_feed & in_messenger).cast("long").alias("both"),
        _counted(F.col("messages_sent") > 0).alias("senders"), _counted(F.col("messages_received") > 0).alias("receivers"),
        *[_counted(used[tab] & (lived[tab] == 0)).alias(f"{tab}_new") for tab in used],
        *[_counted(used[tab] & (lived[tab] == 7)).alias(f"{tab}_back") for tab in used])


def _newcomers(users: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Who was new seven days before each of ``dates``, counted on that date."""
    tabs = ("app", "feed", "messenger")
    per_date = [F.struct(F.lit(d).alias("date"), *[_counted(F.col(f"{tab}_first") == F.lit(d - _WEEK)).alias(f"{tab}_cohort") for tab in tabs])
                for d in dates]
    rows = users.select(*DIMENSIONS, F.explode(F.array(*per_date)).alias("c")).select(*DIMENSIONS, "c.*")
    return rows.where("app_cohort + feed_cohort + messenger_cohort > 0")


def _figures() -> dict[str, dict[str, tuple[Column, bool]]]:
    """Figures of every tab from the sums, and whether each counts something (0 without rows)."""
    def count(name: str) -> tuple[Column, bool]:
        return F.col(name), True

    def ratio(num: str, den: str) -> tuple[Column, bool]:
        return safe_ratio(num, den), False

    return {
        "app": {
            "total_users": count("app_users"), "feed_only_users": (F.col("feed_users") - F.col("both"), True),
            "messenger_only_users": (F.col("messenger_users") - F.col("both"), True), "both_services_users": count("both"),
            "new_users": count("app_new"), "retention_7d": ratio("app_back", "app_cohort"), "ctr": ratio("likes", "views"),
            "messages_per_user": ratio("messages", "app_users")},
        "feed": {
            "feed_users": count("feed_users"), "new_users": count("feed_new"), "retention_7d": ratio("feed_back", "feed_cohort"),
            "unique_posts": count("unique_posts"), "views": count("views"), "likes": count("likes"), "ctr": ratio("likes", "views"),
            "likes_per_post": ratio("likes", "unique_posts"), "posts_per_user": ratio("posts", "feed_users"),
            "views_per_user": ratio("views", "feed_users"), "likes_per_user": ratio("likes", "feed_users"),
            "avg_view_to_like_seconds": (F.col("reaction"), False)},
        "messenger": {
            "senders": count("senders"), "receivers": count("receivers"), "new_users": count("messenger_new"),
            "retention_7d": ratio("messenger_back", "messenger_cohort"), "receiver_sender_ratio": ratio("receivers", "senders"),
            "messages": count("messages"), "messages_per_sender": ratio("messages", "senders"),
            "avg_time_between_messages_sent": (F.col("pause"), False)},
    }


#: Distinct posts don't add up over groups of users.
ONLY_OVERALL = ("unique_posts", "likes_per_post")


def product_dashboard(feed: DataFrame, messenger: DataFrame, posts: DataFrame, history: DataFrame, day: dt.date,
                      first_day: dt.date) -> DataFrame:
    """Figures of ``day`` beside those of seven days earlier, per tab, dimension and group.

    ``feed``, ``messenger`` and ``posts`` are daily facts of at least the two dates,
    ``history`` is the state of all users as of ``day``. Before ``first_day`` there
    are no figures.
    """
    before = day - _WEEK
    dates = [day, before]
    users = _labelled(history)
    feed, messenger, posts = (x.where(F.col("date").isin(dates)) for x in (feed, messenger, posts))
    rows = _active(feed, messenger, users).unionByName(_newcomers(users, dates), allowMissingColumns=True)
    # A row without counters for each date, so that days without activity have figures too.
    blank = feed.sparkSession.range(2).select(F.date_add(F.lit(before), (F.col("id") * 7).cast("int")).alias("date"))
    rows = rows.unionByName(blank, allowMissingColumns=True)

    averages = ("reaction", "pause")
    counters = [c for c in rows.columns if c not in ("date", *DIMENSIONS, *averages)]
    chosen = [F.when(F.grouping(d) == 0, F.struct(F.lit(d).alias("dimension"), F.col(d).alias("group_value"))) for d in DIMENSIONS]
    overall = F.struct(F.lit("all").alias("dimension"), F.lit("").alias("group_value"))
    sums = rows.groupingSets([("date",), *[("date", d) for d in DIMENSIONS]], "date", *DIMENSIONS).agg(
        F.coalesce(*chosen, overall).alias("g"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counters],
        *[F.avg(c).alias(c) for c in averages]).select("date", "g.*", *counters, *averages)
    sums = sums.join(F.broadcast(posts.groupBy("date").agg(F.count("*").alias("unique_posts"))), "date", "left").fillna(0, ["unique_posts"])

    long = sums.select("date", "dimension", "group_value", F.explode(F.array(*[
        F.struct(F.lit(tab).alias("tab"), F.lit(metric).alias("metric"), value.cast("double").alias("value"), F.lit(counts).alias("counts"),
                 (F.col(f"{tab}_users") > 0).alias("active"))
        for tab, figures in _figures().items() for metric, (value, counts) in figures.items()])).alias("f")).select(
        "date", "dimension", "group_value", "f.*")
    out = long.groupBy("tab", "dimension", "group_value", "metric", "counts").agg(
        F.max(F.when(F.col("date") == F.lit(day), F.col("value"))).alias("value"),
        F.max(F.when(F.col("date") == F.lit(before), F.col("value"))).alias("previous_value"),
        F.bool_or((F.col("date") == F.lit(day)) & F.col("active")).alias("active"))
    grouped = F.col("dimension") != "all"
    out = out.where(~grouped | (F.col("active") & ~F.col("metric").isin(*ONLY_OVERALL)))
    previous = F.coalesce("previous_value", F.when(F.col("counts"), 0.0)) if before >= first_day else F.lit(None).cast("double")
    out = out.withColumn("previous_value", previous)
    change = F.when(F.col("previous_value") != 0, (F.col("value") - F.col("previous_value")) / F.col("previous_value"))
    return out.select("tab", "dimension", "group_value", "metric", "value", "previous_value", change.alias("change"))
