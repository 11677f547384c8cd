"""Structured Streaming: per-slot metrics kept current as events arrive, and alerts
written once per metric and slot as slots close.

Spark's streaming aggregation has no exact distinct count, so the state keeps the
users of a slot as bitmaps: one per slot, log and block of 32,768 neighbouring
user ids. A user sets the same bit however often and however late rows arrive,
and bitmaps of different blocks add up. Ids that lie close together, as counted-up
ids do, share a bitmap of 4 KB; ids spread over the whole range of bigint would
need one each.

A micro-batch gives the new totals of the blocks it changed, without any user id.
They are stored by date, then batch, so that a retried batch replaces its own rows
and only the dates it touched are listed and read to renew the slot table. With
the stream's checkpoint, a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import SENTINEL_BEFORE, floor_time, safe_ratio, ts_ntz
from feedpulse.operators import anomaly
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedpulse.sources.sinks import read_back, read_or_empty, write_table

COUNTS = ("views", "likes", "messages")
#: Keeps stream state on the executors' disks, so that it may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TOTALS_SCHEMA = ("slot_start timestamp_ntz, kind string, id_block bigint, users bigint, views bigint, likes bigint, "
                 "messages bigint, date date, batch_id bigint")
#: How long a slot waits for the log that lags behind.
ALLOWED_DELAY = dt.timedelta(hours=2)
CHECKED_SCHEMA = "slot_start timestamp_ntz"
ALERT_SCHEMA = ("metric string, slot_start timestamp_ntz, value double, lower_bound double, upper_bound double, "
                "status string")
SLOT_SCHEMA = ("slot_start timestamp_ntz, users_feed bigint, users_messenger bigint, views bigint, likes bigint, "
               "ctr double, messages bigint, date date")


def log_streams(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both logs as file streams under their declared schemas.

    Files named ``feed_actions.parquet`` or ``feed_actions-<number>.parquet`` in
    ``root``, files inside folders of these names, and the same for
    ``message_actions`` are picked up. A micro-batch takes all files that have
    landed: with a part of them, one log would seem to lag behind the other.
    """
    def log(name: str, schema) -> DataFrame:
        return spark.readStream.schema(schema).parquet(f"{root}/{name}{{.parquet,-[0-9]*.parquet}}")

    return log("feed_actions", FEED_SCHEMA), log("message_actions", MESSAGE_SCHEMA)


def slot_rows(feed: DataFrame, msgs: DataFrame, minutes: int = 15) -> DataFrame:
    """Valid rows of both streams as (slot_start, kind, user_id, views, likes, messages)."""
    real = F.col("time").isNotNull() & (F.col("time") >= ts_ntz(SENTINEL_BEFORE))
    f = feed.where(real & F.col("action").isin("view", "like")).select(
        floor_time("time", minutes).alias("slot_start"), F.lit("f").alias("kind"), "user_id",
        (F.col("action") == "view").cast("long").alias("views"),
        (F.col("action") == "like").cast("long").alias("likes"), F.lit(0).cast("long").alias("messages"))
    m = msgs.where(real & F.col("receiver_id").isNotNull()).select(
        floor_time("time", minutes).alias("slot_start"), F.lit("m").alias("kind"), "user_id",
        F.lit(0).cast("long").alias("views"), F.lit(0).cast("long").alias("likes"),
        F.lit(1).cast("long").alias("messages"))
    return f.unionByName(m)


def running_totals(rows: DataFrame) -> DataFrame:
    """Totals so far per slot, log and block of user ids; on a stream, of the blocks a batch changed."""
    block = F.bitmap_bucket_number("user_id")
    totals = rows.groupBy("slot_start", "kind", block.alias("id_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"),
        *[F.sum(c).alias(c) for c in COUNTS])
    # Rows without a user id count as one user, as in the batch job.
    users = F.when(F.col("id_block").isNull(), F.lit(1)).otherwise(F.bitmap_count("users")).cast("long")
    return totals.withColumn("users", users).withColumn("date", F.to_date("slot_start"))


def slots_from_totals(totals: DataFrame) -> DataFrame:
    """One row per slot from the totals that its batches left; the latest batch of each block counts."""
    latest = totals.groupBy("date", "slot_start", "kind", "id_block").agg(
        F.max_by(F.struct("users", *COUNTS), "batch_id").alias("t")).select("date", "slot_start", "kind", "t.*")
    slots = latest.groupBy("date", "slot_start").agg(
        F.sum(F.when(F.col("kind") == "f", F.col("users")).otherwise(0)).alias("users_feed"),
        F.sum(F.when(F.col("kind") == "m", F.col("users")).otherwise(0)).alias("users_messenger"),
        *[F.sum(c).alias(c) for c in COUNTS])
    return slots.select("slot_start", "users_feed", "users_messenger", "views", "likes",
                        safe_ratio("likes", "views").alias("ctr"), "messages", "date")


class SlotTableWriter:
    """foreachBatch handler that maintains ``<out>/slots`` (and optionally alerts)."""

    def __init__(self, out_dir: str, rules: list | None = None, minutes: int = 15):
        self.out = out_dir
        self.rules = rules
        self.minutes = minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = Observation()
        # The dates of a batch: few, as they span what has landed since the last one.
        totals = batch.withColumn("batch_id", F.lit(batch_id)).observe(seen, F.collect_set("date").alias("dates"))
        write_table(totals, f"{self.out}/totals", partition_by=("date", "batch_id"))
        touched = [f"{self.out}/totals/date={date}" for date in sorted(seen.get["dates"])]
        if not touched:
            return
        stored = spark.read.schema(TOTALS_SCHEMA).option("basePath", f"{self.out}/totals").parquet(*touched)
        write_table(slots_from_totals(stored), f"{self.out}/slots", partition_by=("date",))
        if self.rules:
            self._alert(spark, batch_id)

    def _alert(self, spark: SparkSession, batch_id: int) -> None:
        slots = read_back(spark, f"{self.out}/slots")
        first, newest, feed, messages = slots.agg(
            F.min("slot_start"), F.max("slot_start"), F.max(F.when(F.col("users_feed") > 0, F.col("slot_start"))),
            F.max(F.when(F.col("users_messenger") > 0, F.col("slot_start")))).first()
        if newest is None:
            return
        # A slot closes when both logs have passed it, or when one is ahead by the allowed delay.
        horizon = max(min(feed or first, messages or first), newest - ALLOWED_DELAY)
        if horizon <= first:
            return
        # Slots without any row are checked, too: an outage leaves none.
        span = F.sequence(ts_ntz(first), ts_ntz(horizon), F.expr(f"INTERVAL {self.minutes} MINUTES"))
        closed = spark.range(1).select(F.explode(span).alias("slot_start")).where(F.col("slot_start") < ts_ntz(horizon))
        checked = read_or_empty(spark, f"{self.out}/checked", CHECKED_SCHEMA)
        fresh = closed.join(checked, "slot_start", "left_anti")
        # Slot starts to check in this batch (bounded by the slots that closed).
        to_check = sorted(r.slot_start for r in fresh.collect())
        if not to_check:
            return
        history = dt.timedelta(days=max(r.history_days for r in self.rules))
        start, end = to_check[0].date() - history, to_check[-1].date()
        times = sorted({s.time() for s in to_check})
        # Slots before the logs begin are unknown, not empty: bounds of zeros would make the first days stand out.
        grid = anomaly.same_slot_grid(spark, start, end, self.minutes, times).where(F.col("slot_start") >= ts_ntz(first))
        counts = slots.where(F.col("date").between(start, end)).select(
            "slot_start", "users_feed", "users_messenger", "views", "likes", "messages")
        series = anomaly.with_metrics(grid, counts, "slot_start")
        metrics = [r.metric for r in self.rules]
        long = anomaly.to_long(series, ["slot_start", "slot_of_day"], metrics)
        settings = spark.createDataFrame([(r.metric, float(r.threshold), int(r.window_size), int(r.smooth_window))
                                          for r in self.rules],
                                         "metric string, threshold double, window_size int, smooth_window int")
        long = long.join(F.broadcast(settings), "metric")
        bounds = anomaly.mad_bounds(long, ["metric", "slot_of_day"], "slot_start", F.col("window_size"),
                                    F.col("threshold"), F.col("smooth_window"),
                                    max(r.window_size for r in self.rules), max(r.smooth_window for r in self.rules))
        checked_now = spark.createDataFrame([(s,) for s in to_check], CHECKED_SCHEMA)
        out = bounds.join(F.broadcast(checked_now), "slot_start").withColumn(
            "status", anomaly.status(F.col("value"), F.col("lower_bound"), F.col("upper_bound")))
        alerts = out.where(F.col("status").isin("above", "below")).select(
            "metric", "slot_start", "value", "lower_bound", "upper_bound", "status")
        write_table(alerts.withColumn("batch_id", F.lit(batch_id)), f"{self.out}/alerts", partition_by=("batch_id",))
        write_table(checked_now.withColumn("batch_id", F.lit(batch_id)), f"{self.out}/checked",
                    partition_by=("batch_id",))


def run_slot_stream(spark: SparkSession, root: str, out_dir: str, rules: list | None = None,
                    minutes: int = 15, available_now: bool = True):
    """Start the slot stream over both logs; with ``available_now`` it processes
    everything present and stops. Returns the streaming query."""
    feed, msgs = log_streams(spark, root)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    totals = running_totals(slot_rows(feed, msgs, minutes))
    writer = (totals.writeStream.outputMode("update").foreachBatch(SlotTableWriter(out_dir, rules, minutes))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
