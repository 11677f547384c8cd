"""Star-schema warehouse: daily fact tables, user and date dimensions, activity cubes.

Facts are built in two aggregation levels. The first level groups by the full
fine key (date, user, post) or (date, user, role, counterpart), which spreads
a hot post or a chatty pair over many keys; the second level rolls those rows
up with map-side partial aggregation, so a pinned post that holds a tenth of
all rows still reaches its reducer as one partial row per map task.
Mean gaps use the identity mean(diff) = (last - first) / (n - 1), so no
ordered window over events is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import seconds_between
from feedpulse.sources.schemas import CUBE_DIMS, PROFILE_FIELDS


def _gap(first: Column, last: Column, n: Column) -> Column:
    return F.when(n >= 2, seconds_between(first, last).cast("double") / (n - 1))


def feed_post_days(feed_ev: DataFrame) -> DataFrame:
    """Per (date, user_id, post_id): view and like counts and first/last times."""
    view = F.col("action") == "view"
    like = F.col("action") == "like"
    return feed_ev.groupBy("date", "user_id", "post_id").agg(
        F.count_if(view).alias("views"), F.count_if(like).alias("likes"),
        F.min(F.when(view, F.col("time"))).alias("first_view"),
        F.max(F.when(view, F.col("time"))).alias("last_view"),
        F.min(F.when(like, F.col("time"))).alias("first_like"),
        F.max(F.when(like, F.col("time"))).alias("last_like"))


def fact_daily_feed(feed_ev: DataFrame) -> DataFrame:
    """Per date and user: first/last view and like, posts, views, likes, mean gaps,
    and view-to-like seconds weighted by each qualifying post's row count."""
    p = feed_post_days(feed_ev)
    d = seconds_between(F.col("first_view"), F.col("first_like"))
    qualifies = F.col("first_view").isNotNull() & F.col("first_like").isNotNull() & (d >= 0)
    weight = F.col("views") + F.col("likes")
    agg = p.groupBy("date", "user_id").agg(
        F.min("first_view").alias("first_view_time"),
        F.min("first_like").alias("first_like_time"),
        F.max("last_view").alias("last_view_time"),
        F.max("last_like").alias("last_like_time"),
        F.count("*").alias("posts"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.sum(F.when(qualifies, d * weight)).alias("_vl_num"),
        F.sum(F.when(qualifies, weight)).alias("_vl_den"))
    return agg.select(
        "date", "user_id", "first_view_time", "first_like_time", "last_view_time", "last_like_time",
        F.col("posts").cast("bigint"), F.col("views").cast("bigint"), F.col("likes").cast("bigint"),
        _gap(F.col("first_view_time"), F.col("last_view_time"), F.col("views")).alias("avg_time_between_views"),
        _gap(F.col("first_like_time"), F.col("last_like_time"), F.col("likes")).alias("avg_time_between_likes"),
        (F.col("_vl_num") / F.col("_vl_den")).cast("double").alias("avg_view_to_like_seconds"))


def fact_daily_posts(feed_ev: DataFrame) -> DataFrame:
    """Per date and post: first/last action, views, likes, unique viewers and likers,
    mean gaps, and first like minus first view over all users when not negative."""
    p = feed_post_days(feed_ev)
    agg = p.groupBy("date", "post_id").agg(
        F.min(F.least("first_view", "first_like")).alias("first_action_time"),
        F.max(F.greatest("last_view", "last_like")).alias("last_action_time"),
        F.sum("views").cast("bigint").alias("views"), F.sum("likes").cast("bigint").alias("likes"),
        F.count_if(F.col("views") > 0).alias("unique_viewers"),
        F.count_if(F.col("likes") > 0).alias("unique_likers"),
        F.min("first_view").alias("fv"), F.max("last_view").alias("lv"),
        F.min("first_like").alias("fl"), F.max("last_like").alias("ll"))
    v2l = seconds_between(F.col("fv"), F.col("fl")).cast("double")
    return agg.select(
        "date", "post_id", "first_action_time", "last_action_time", "views", "likes",
        "unique_viewers", "unique_likers",
        _gap(F.col("fv"), F.col("lv"), F.col("views")).alias("avg_time_between_views"),
        _gap(F.col("fl"), F.col("ll"), F.col("likes")).alias("avg_time_between_likes"),
        F.when(v2l >= 0, v2l).alias("avg_view_to_like_seconds"))


def message_roles(msg_ev: DataFrame) -> DataFrame:
    """Each message as two rows: the sender's 'sent' row and the receiver's 'received' row."""
    return msg_ev.select("date", "time", F.explode(F.array(
        F.struct(F.col("user_id").alias("user_id"), F.lit("sent").alias("role"),
                 F.col("receiver_id").alias("other")),
        F.struct(F.col("receiver_id").alias("user_id"), F.lit("received").alias("role"),
                 F.col("user_id").alias("other")))).alias("r")).select(
        "date", "time", "r.user_id", "r.role", "r.other")


def fact_daily_messenger(msg_ev: DataFrame) -> DataFrame:
    """Per date and user who sent or received: both sides' first/last time,
    distinct counterparts, messages and mean gap. Self-messages count on both sides."""
    return messenger_days(message_roles(msg_ev))


def messenger_days(roles: DataFrame) -> DataFrame:
    """The daily messenger facts from the rows of ``message_roles``."""
    pairs = roles.groupBy("date", "user_id", "role", "other").agg(
        F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
    sent = F.col("role") == "sent"
    recv = F.col("role") == "received"
    agg = pairs.groupBy("date", "user_id").agg(
        F.min(F.when(sent, F.col("first"))).alias("first_sent_time"),
        F.max(F.when(sent, F.col("last"))).alias("last_sent_time"),
        F.count_if(sent).alias("users_sent"),
        F.coalesce(F.sum(F.when(sent, F.col("n"))), F.lit(0)).cast("bigint").alias("messages_sent"),
        F.min(F.when(recv, F.col("first"))).alias("first_received_time"),
        F.max(F.when(recv, F.col("last"))).alias("last_received_time"),
        F.count_if(recv).alias("users_received"),
        F.coalesce(F.sum(F.when(recv, F.col("n"))), F.lit(0)).cast("bigint").alias("messages_received"))
    return agg.select(
        "date", "user_id", "first_sent_time", "last_sent_time", "users_sent", "messages_sent",
        _gap(F.col("first_sent_time"), F.col("last_sent_time"), F.col("messages_sent"))
        .alias("avg_time_between_messages_sent"),
        "first_received_time", "last_received_time", "users_received", "messages_received",
        _gap(F.col("first_received_time"), F.col("last_received_time"), F.col("messages_received"))
        .alias("avg_time_between_messages_received"))


def fact_user_connections(msg_ev: DataFrame) -> DataFrame:
    """Messages per date, sender and receiver (direction matters)."""
    return (msg_ev.groupBy("date", F.col("user_id").alias("sender_id"), "receiver_id")
            .agg(F.count("*").alias("messages_count")))


def acting_profiles(feed_ev: DataFrame, msg_ev: DataFrame) -> DataFrame:
    """Rows that carry the acting user's profile: valid feed rows and sent messages."""
    cols = ["user_id", "time", *PROFILE_FIELDS]
    return feed_ev.select(*cols).unionByName(msg_ev.select(*cols))


def latest_profiles(rows: DataFrame, order_col: str) -> DataFrame:
    """Per user, the row with the greatest ``order_col``; ties go to the greatest
    profile values compared in field order, NULL lowest (struct ordering)."""
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in PROFILE_FIELDS])).alias("b")
    return rows.groupBy("user_id").agg(best).select(
        "user_id", *[F.col(f"b.{c}").alias(c) for c in PROFILE_FIELDS], F.col(f"b.{order_col}").alias(order_col))


def dim_users(feed_ev: DataFrame, msg_ev: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest profile of every acting user, versioned with the run date (as_of + 1)."""
    latest = latest_profiles(acting_profiles(feed_ev, msg_ev), "time")
    return latest.select("user_id", *PROFILE_FIELDS,
                         F.lit(as_of + dt.timedelta(days=1)).alias("version"))


def upsert_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per user, the candidate with the highest version; ties to the greater values."""
    cols = ["user_id", *PROFILE_FIELDS, "version"]
    latest = latest_profiles(current.select(*cols).unionByName(updates.select(*cols)), "version")
    return latest.select(*cols)


def dim_dates(spark: SparkSession, start: dt.date, days: int = 730) -> DataFrame:
    """Calendar rows from ``start`` for ``days`` days with ISO weekday and week."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("date"))
    dow = (F.weekday("date") + 1).cast("int")
    return base.select(
        "date", dow.alias("day_of_week"), F.date_format("date", "EEEE").alias("day_name"),
        F.month("date").alias("month"), F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"), F.year("date").alias("year"),
        (dow >= 6).alias("is_weekend"), F.weekofyear("date").alias("week_number"))


# ---------------------------------------------------------------------------
# Activity cubes: per date and the six profile dimensions of each user's latest
# profile. Lifetime is days since the user's first row in the cube's own facts.
# Each cube unions its user-day rows with a copy of the lifetime-0 rows moved
# seven days later, and aggregates once, which yields "new users 7 days ago"
# without a self-join on a shifted date.
# ---------------------------------------------------------------------------

def _cube_dims(dims: DataFrame | None) -> tuple[str, ...]:
    return () if dims is None else tuple(CUBE_DIMS)


def _with_lifetime(user_rows: DataFrame) -> DataFrame:
    first = F.min("date").over(Window.partitionBy("user_id"))
    return user_rows.withColumn("lifetime", F.datediff(F.col("date"), first))


def _cube(user_rows: DataFrame, dims: DataFrame | None, as_of: dt.date, measures: dict[str, Column],
          shifted_name: str) -> DataFrame:
    """Cube rows in one pass: every user-day emits its own row, and a lifetime-0
    user-day also emits a copy dated seven days later that only counts toward
    ``shifted_name``; both leave through one ``explode``, so the user-day, window
    and dimension join are computed once."""
    rows, by = _with_lifetime(user_rows), _cube_dims(dims)
    if by:
        rows = rows.join(dims.select("user_id", *by), "user_id", "left")
    names = list(measures)
    zero = [F.lit(None).cast("long").alias(k) for k in names]
    current = F.struct(F.col("date").alias("date"), *[m.cast("double").alias(k) for k, m in measures.items()],
                       F.lit(0).cast("long").alias(shifted_name))
    later = F.when((F.col("lifetime") == 0) & (F.date_add("date", 7) <= F.lit(as_of)), F.struct(
        F.date_add("date", 7).alias("date"), *[z.cast("double").alias(k) for z, k in zip(zero, names)],
        F.lit(1).cast("long").alias(shifted_name)))
    out = rows.select(*by, F.explode(F.array(current, later)).alias("r")).where(F.col("r").isNotNull())
    out = out.select(F.col("r.date").alias("date"), *by, *[F.col(f"r.{k}").alias(k) for k in names],
                     F.col(f"r.{shifted_name}").alias(shifted_name))
    # Most profiles have one user a day, so sums before the shuffle save nothing; ranges of dates are written as they are.
    return out.repartitionByRange("date", *by) if by else out


def app_daily_activity(feed_ev: DataFrame, msg_ev: DataFrame, dims: DataFrame | None, as_of: dt.date) -> DataFrame:
    """App cube from valid events: each message counts for its sender and receiver.

    Without ``dims`` there is one row per date, and no profile is read.
    """
    sender = msg_ev.select("date", "user_id", F.lit(1).alias("sent"))
    receiver = msg_ev.select("date", F.col("receiver_id").alias("user_id"), F.lit(0).alias("sent"))
    f = feed_ev.select("date", "user_id", (F.col("action") == "view").cast("long").alias("v"),
                       (F.col("action") == "like").cast("long").alias("l"), F.lit(0).cast("long").alias("s"),
                       F.lit(1).alias("fr"), F.lit(0).alias("mr"))
    m = sender.unionByName(receiver).select(
        "date", "user_id", F.lit(0).cast("long").alias("v"), F.lit(0).cast("long").alias("l"),
        F.col("sent").cast("long").alias("s"), F.lit(0).alias("fr"), F.lit(1).alias("mr"))
    return _app_cube(f.unionByName(m), dims, as_of)


def app_daily_activity_from_facts(feed_facts: DataFrame, msg_facts: DataFrame, dims: DataFrame,
                                  as_of: dt.date) -> DataFrame:
    """The same app cube from stored daily facts (one row per date and user in each)."""
    f = feed_facts.select("date", "user_id", F.col("views").cast("long").alias("v"),
                          F.col("likes").cast("long").alias("l"), F.lit(0).cast("long").alias("s"),
                          F.lit(1).alias("fr"), F.lit(0).alias("mr"))
    m = msg_facts.select("date", "user_id", F.lit(0).cast("long").alias("v"), F.lit(0).cast("long").alias("l"),
                         F.col("messages_sent").cast("long").alias("s"), F.lit(0).alias("fr"), F.lit(1).alias("mr"))
    return _app_cube(f.unionByName(m), dims, as_of)


def _app_cube(rows: DataFrame, dims: DataFrame | None, as_of: dt.date) -> DataFrame:
    if dims is not None:
        # Dealt by user, the rows serve the daily sums, each user's first date and the join with profiles alike.
        rows = rows.repartition("user_id")
    ud = rows.groupBy("date", "user_id").agg(
        F.sum("v").alias("views"), F.sum("l").alias("likes"), F.sum("s").cast("long").alias("messages_sent"),
        (F.sum("fr") > 0).alias("is_feed"), (F.sum("mr") > 0).alias("is_messenger"))
    lt = F.col("lifetime")
    measures = {
        "total_users": F.lit(1).cast("long"),
        "feed_only_users": (F.col("is_feed") & ~F.col("is_messenger")).cast("long"),
        "messenger_only_users": (~F.col("is_feed") & F.col("is_messenger")).cast("long"),
        "both_services_users": (F.col("is_feed") & F.col("is_messenger")).cast("long"),
        "messenger_users": F.col("is_messenger").cast("long"),
        "new_users_lifetime_0": (lt == 0).cast("long"),
        "users_lifetime_7d": (lt == 7).cast("long"),
        "views": F.col("views"), "likes": F.col("likes"), "messages_sent": F.col("messages_sent"),
    }
    by = _cube_dims(dims)
    rows = _cube(ud, dims, as_of, measures, "new_users_7_days_ago")
    out = rows.groupBy("date", *by).agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in measures],
        F.sum("new_users_7_days_ago").cast("bigint").alias("new_users_7_days_ago"))
    return out.select("date", *by, "total_users", "feed_only_users", "messenger_only_users",
                      "both_services_users", "messenger_users", "new_users_lifetime_0",
                      "users_lifetime_7d", "new_users_7_days_ago", "views", "likes", "messages_sent")


def feed_daily_activity(facts: DataFrame, dims: DataFrame, as_of: dt.date) -> DataFrame:
    """Feed cube from ``fact_daily_feed`` rows."""
    lt = F.col("lifetime")
    measures = {
        "views": F.col("views"), "likes": F.col("likes"), "posts": F.col("posts"),
        "vl": F.col("avg_view_to_like_seconds"),
        "feed_users": F.lit(1).cast("long"),
        "feed_new_users_lifetime_0": (lt == 0).cast("long"),
        "feed_users_lifetime_7d": (lt == 7).cast("long"),
    }
    rows = _cube(facts, dims, as_of, measures, "feed_new_users_7_days_ago")
    out = rows.groupBy("date", *CUBE_DIMS).agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in measures if k != "vl"],
        F.coalesce(F.avg("vl"), F.lit(0.0)).alias("avg_view_to_like_seconds"),
        F.sum("feed_new_users_7_days_ago").cast("bigint").alias("feed_new_users_7_days_ago"))
    return out.select("date", *CUBE_DIMS, "views", "likes", "posts", "avg_view_to_like_seconds",
                      "feed_users", "feed_new_users_lifetime_0", "feed_users_lifetime_7d",
                      "feed_new_users_7_days_ago")


def messenger_daily_activity(facts: DataFrame, dims: DataFrame, as_of: dt.date) -> DataFrame:
    """Messenger cube from ``fact_daily_messenger`` rows."""
    lt = F.col("lifetime")
    sent = F.col("messages_sent") > 0
    received = F.col("messages_received") > 0
    measures = {
        "total_senders": sent.cast("long"),
        "total_receivers": (received & ~sent).cast("long"),
        "all_receivers": received.cast("long"),
        "new_users_lifetime_0": (lt == 0).cast("long"),
        "users_lifetime_7d": (lt == 7).cast("long"),
        "messages_sent": F.col("messages_sent"),
        "gap": F.col("avg_time_between_messages_sent"),
    }
    rows = _cube(facts, dims, as_of, measures, "new_messenger_users_7_days_ago")
    out = rows.groupBy("date", *CUBE_DIMS).agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in measures if k != "gap"],
        F.avg("gap").alias("avg_time_between_messages_sent"),
        F.sum("new_messenger_users_7_days_ago").cast("bigint").alias("new_messenger_users_7_days_ago"))
    return out.select("date", *CUBE_DIMS, "total_senders", "total_receivers", "all_receivers",
                      "new_users_lifetime_0", "users_lifetime_7d", "new_messenger_users_7_days_ago",
                      "messages_sent", "avg_time_between_messages_sent")
