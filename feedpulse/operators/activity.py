"""Per user and date activity, the shared input of the report, KPI and cohort operators.

Both logs are projected to the same narrow row and reduced in a single
``groupBy(date, user_id)``, so each user-day is one row and the logs are
scanned once. The partial aggregation runs map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_days(feed_ev: DataFrame, msg_ev: DataFrame) -> DataFrame:
    """One row per (date, user_id) with feed or sending activity.

    Columns: date, user_id, views, likes, messages, is_feed, is_messenger.
    ``feed_ev`` and ``msg_ev`` are valid rows with a ``date`` column.
    """
    f = feed_ev.select(
        "date", "user_id",
        (F.col("action") == "view").cast("long").alias("views"),
        (F.col("action") == "like").cast("long").alias("likes"),
        F.lit(0).cast("long").alias("messages"),
        F.lit(1).cast("long").alias("feed_rows"))
    m = msg_ev.select(
        "date", "user_id",
        F.lit(0).cast("long").alias("views"), F.lit(0).cast("long").alias("likes"),
        F.lit(1).cast("long").alias("messages"), F.lit(0).cast("long").alias("feed_rows"))
    return (f.unionByName(m).groupBy("date", "user_id").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.sum("messages").alias("messages"),
        (F.sum("feed_rows") > 0).alias("is_feed"),
        (F.sum("messages") > 0).alias("is_messenger")))


def service_activity(feed_ev: DataFrame, msg_ev: DataFrame) -> DataFrame:
    """Distinct (user_id, date, service) rows: 'feed' or 'messenger'."""
    f = feed_ev.select("user_id", "date", F.lit("feed").alias("service"))
    m = msg_ev.select("user_id", "date", F.lit("messenger").alias("service"))
    return f.unionByName(m).distinct()


def first_dates(ud: DataFrame) -> DataFrame:
    """Per user: first app, feed and messenger dates from a user-day table."""
    return ud.groupBy("user_id").agg(
        F.min("date").alias("first_app_date"),
        F.min(F.when(F.col("is_feed"), F.col("date"))).alias("first_feed_date"),
        F.min(F.when(F.col("is_messenger"), F.col("date"))).alias("first_messenger_date"))
