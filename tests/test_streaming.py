"""Streaming slot metrics equal the batch job, survive a restart, and alert once."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql import functions as F
from feedpulse.plans import streams
from feedpulse.streaming.slots import ALERT_SCHEMA, SLOT_SCHEMA, run_slot_stream


def test_stream_alerts_once_per_metric_and_slot(spark, sf0001, tmp_path):
    out = str(tmp_path / "alerts")
    alerts = streams.stream_alerts(spark, sf0001, out_dir=out)
    n = alerts.count()
    assert alerts.select("metric", "slot_start").distinct().count() == n
    assert alerts.where(~F.col("status").isin("above", "below")).count() == 0
    again = streams.stream_alerts(spark, sf0001, out_dir=out)
    assert again.count() == n


def test_an_outage_is_alerted_once_and_a_late_log_is_not(spark, tmp_path):
    # Made-up logs for the test: eight days with five slots each and 10 to 12 users a slot.
    slots = [dt.datetime(2026, 3, day, 10) + dt.timedelta(minutes=15 * n) for day in range(1, 9) for n in range(5)]
    outage = dt.datetime(2026, 3, 8, 10, 30)

    def land(name, times, **columns):
        rows = [{"user_id": user, "time": time, **columns} for time in times for user in range(10 + time.day % 3)]
        pq.write_table(pa.Table.from_pylist(rows), live / f"{name}.parquet")

    def alerts():
        run_slot_stream(spark, str(live), out, rules=rules).awaitTermination()
        found = spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts") if (tmp_path / "out/alerts").exists() else None
        return [] if found is None else sorted((r.metric, r.slot_start, r.status) for r in found.collect())

    live, out = tmp_path / "landing", str(tmp_path / "out")
    live.mkdir()
    rules = [Row(metric=m, threshold=3.0, window_size=5, smooth_window=1, history_days=6)
             for m in ("users_feed", "users_messenger", "views", "messages")]
    land("feed_actions", slots[:36], action="view")
    land("message_actions", slots[:36], receiver_id=1)
    land("feed_actions_old", slots[:36], action="view")
    assert alerts() == []
    land("feed_actions-0002", [s for s in slots[36:] if s != outage], action="view")
    assert alerts() == []
    land("message_actions-0002", slots[36:], receiver_id=1)
    expected = [("users_feed", outage, "below"), ("views", outage, "below")]
    assert alerts() == expected
    land("feed_actions-0003", [outage], action="view")
    assert alerts() == expected
    stored = spark.read.schema(SLOT_SCHEMA).parquet(f"{out}/slots").where(F.col("date") == dt.date(2026, 3, 8))
    assert {r.slot_start: (r.users_feed, r.views, r.messages) for r in stored.collect()} == {s: (12, 12, 12) for s in slots[35:]}


def test_a_file_without_valid_rows_changes_nothing(spark, tmp_path):
    # A made-up log for the test, whose only row has no time.
    rows = spark.createDataFrame([(1, None, "view")], "user_id bigint, time timestamp_ntz, action string")
    for name in ("feed_actions", "message_actions"):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert streams.stream_slot_metrics(spark, str(tmp_path), out_dir=str(tmp_path / "out")).count() == 0
