"""Validity rules of the two logs and the typed scan over a date range.

A feed row counts as activity when its time is set and its action is exactly
'view' or 'like' (case and blanks matter). A message counts when its time and
receiver are set. Repeated rows are kept: the logs have no event id, so a
retried load cannot be told from a real repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import time_on_dates
from feedpulse.sources.schemas import LOG_ROW_SCHEMA

FEED_ACTIONS = ("view", "like")


def is_valid_feed() -> F.Column:
    return F.col("action").isin(*FEED_ACTIONS) & F.col("time").isNotNull()


def is_valid_message() -> F.Column:
    return F.col("receiver_id").isNotNull() & F.col("time").isNotNull()


def feed_events(feed: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Valid feed rows dated start..end (inclusive), with a ``date`` column."""
    return (feed.where(is_valid_feed() & time_on_dates("time", start, end))
            .withColumn("date", F.to_date("time")))


def sent_messages(msgs: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Valid messages dated start..end (inclusive), with a ``date`` column."""
    return (msgs.where(is_valid_message() & time_on_dates("time", start, end))
            .withColumn("date", F.to_date("time")))


def read_logs_typed(feed: DataFrame, msgs: DataFrame, kind: str | None,
                    start: dt.date, end: dt.date) -> DataFrame:
    """Rows of one log (``kind`` 'feed' or 'message', or both when None) dated
    start..end, values exactly as stored, under one shared schema."""
    parts = []
    if kind in (None, "feed"):
        parts.append(feed.where(time_on_dates("time", start, end)).select(
            F.lit("feed").alias("kind"), "user_id", "post_id", "action",
            F.lit(None).cast("long").alias("receiver_id"), "time", "gender", "age", "os",
            "source", "country", "city", "exp_group"))
    if kind in (None, "message"):
        parts.append(msgs.where(time_on_dates("time", start, end)).select(
            F.lit("message").alias("kind"), "user_id", F.lit(None).cast("long").alias("post_id"),
            F.lit(None).cast("string").alias("action"), "receiver_id", "time", "gender", "age",
            "os", "source", "country", "city", "exp_group"))
    if not parts:
        raise ValueError(f"kind must be 'feed', 'message' or None, not {kind!r}")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.to(LOG_ROW_SCHEMA)
