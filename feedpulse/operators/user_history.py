"""What is known of each user, kept up to date from daily rows.

A user's first touches and latest profile are minima and maxima over days, so one
new day is merged into the state of the day before, without reading older days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.sources.schemas import PROFILE_FIELDS


def _merged() -> list[Column]:
    return [F.min("feed_touch").alias("feed_touch"), F.min("sent_touch").alias("sent_touch"),
            F.min("messenger_since").alias("messenger_since"), F.max("profile").alias("profile")]


def user_actions(feed_ev: DataFrame, msg_ev: DataFrame) -> DataFrame:
    """A row per feed row, message sent and message received: date, user and, of the first two, time and profile."""
    acting = ["date", "user_id", "time", *PROFILE_FIELDS]
    received = msg_ev.select("date", F.col("receiver_id").alias("user_id"), F.lit("received").alias("action"))
    return feed_ev.select(*acting, F.lit("feed").alias("action")).unionByName(
        msg_ev.select(*acting, F.lit("sent").alias("action"))).unionByName(received, allowMissingColumns=True)


def user_days(actions: DataFrame) -> DataFrame:
    """Per date and user: first feed row and first message sent (time and source), whether
    the messenger was used at all, and the latest profile of the day."""
    touch = F.struct("time", F.col("source").isNull().alias("no_source"), "source")
    action = F.col("action")
    return actions.groupBy("date", "user_id").agg(
        F.min(F.when(action == "feed", touch)).alias("feed_touch"), F.min(F.when(action == "sent", touch)).alias("sent_touch"),
        F.min(F.when(action != "feed", F.col("date"))).alias("messenger_since"),
        F.max(F.when(action != "received", F.struct("time", *PROFILE_FIELDS))).alias("profile"))


def merged_history(days: DataFrame, known: DataFrame | None, new: list[dt.date], redone: list[dt.date]) -> DataFrame:
    """State of all users after ``new`` dates, from the state ``known`` before them.

    ``redone`` names dates that ``known`` already covers and that were built again.
    Users whose state came from one of them are taken from all their days again;
    everyone else keeps theirs.
    """
    columns = ["user_id", "feed_touch", "sent_touch", "messenger_since", "profile"]
    if known is None:
        return days.groupBy("user_id").agg(*_merged())
    rows = days.where(F.col("date").isin(new + redone))
    if redone:
        dates = [F.to_date("feed_touch.time"), F.to_date("sent_touch.time"), F.col("messenger_since"), F.to_date("profile.time")]
        doubtful = F.lit(False)
        for date in dates:
            doubtful = doubtful | F.coalesce(date.isin(redone), F.lit(False))
        again = known.where(doubtful).select("user_id")
        rows = rows.unionByName(days.where(~F.col("date").isin(new + redone)).join(again, "user_id", "left_semi"))
        known = known.where(~doubtful)
    return known.select(columns).unionByName(rows.select(columns)).groupBy("user_id").agg(*_merged())


def first_touches(history: DataFrame) -> DataFrame:
    """Per user and service in which the user acted: first date and source of the first row."""
    touches = F.array(F.struct(F.lit("feed").alias("service"), F.col("feed_touch").alias("touch")),
                      F.struct(F.lit("messenger").alias("service"), F.col("sent_touch").alias("touch")))
    rows = history.select("user_id", F.explode(touches).alias("t")).where("t.touch is not null")
    return rows.select("user_id", "t.service", F.to_date("t.touch.time").alias("first_date"), F.col("t.touch.source").alias("source"))


def latest_profiles(history: DataFrame, as_of: dt.date) -> DataFrame:
    """The user dimension of everyone who acted, versioned with the day after ``as_of``."""
    return history.where("profile is not null").select(
        "user_id", *[F.col(f"profile.{c}").alias(c) for c in PROFILE_FIELDS], F.lit(as_of + dt.timedelta(days=1)).alias("version"))
