"""Streaming jobs: slot metrics and slot alerts over both logs as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import apply_job_conf, run_dir
from feedpulse.sources import Tables
from feedpulse.sources.sinks import read_or_empty
from feedpulse.streaming.slots import ALERT_SCHEMA, SLOT_SCHEMA, run_slot_stream


def stream_slot_metrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Consume both logs as streams and return the slot table they produced."""
    apply_job_conf(spark)
    out = out_dir or run_dir(spark, "slot_stream")
    run_slot_stream(spark, root, out).awaitTermination()
    return read_or_empty(spark, f"{out}/slots", SLOT_SCHEMA).drop("date")


def stream_alerts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Consume both logs as streams; as slots close, write anomalies once per metric and slot."""
    apply_job_conf(spark)
    out = out_dir or run_dir(spark, "alert_stream")
    rules = Tables(spark, root).alert_rules.collect()
    run_slot_stream(spark, root, out, rules=rules).awaitTermination()
    return read_or_empty(spark, f"{out}/alerts", ALERT_SCHEMA).select(
        "metric", "slot_start", "value", "lower_bound", "upper_bound", "status")
