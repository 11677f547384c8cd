"""Declared schemas of the raw logs and the settings tables.

Scans always use these schemas instead of inferring one, so a file with an
unexpected physical type fails loudly and column pruning reaches the reader.
"""

from pyspark.sql import types as T

PROFILE_FIELDS = ("gender", "age", "os", "source", "country", "city", "exp_group")
# The six profile dimensions of the activity cubes, in cube key order.
CUBE_DIMS = ("gender", "age", "source", "os", "city", "country")

_PROFILE = [
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
]

FEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    *_PROFILE,
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    *_PROFILE,
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    *_PROFILE,
    T.StructField("version", T.DateType()),
])

EXPERIMENTS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("salt", T.StringType()),
    T.StructField("n_buckets", T.IntegerType()),
    T.StructField("control_group", T.IntegerType()),
    T.StructField("test_group", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("pre_start", T.DateType()),
    T.StructField("pre_end", T.DateType()),
    T.StructField("min_effect", T.DoubleType()),
])

CALENDAR_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

ALERT_RULES_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("window_size", T.IntegerType()),
    T.StructField("smooth_window", T.IntegerType()),
    T.StructField("slot_minutes", T.IntegerType()),
    T.StructField("history_days", T.IntegerType()),
    T.StructField("value_format", T.StringType()),
])

MODEL_CONFIGS_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("global_trend", T.StringType()),
    T.StructField("damping", T.DoubleType()),
    T.StructField("penalty", T.StringType()),
    T.StructField("regressors", T.ArrayType(T.StringType())),
    T.StructField("backtest_window", T.StringType()),
])

TABLE_SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "user_snapshots": SNAPSHOT_SCHEMA,
    "experiments": EXPERIMENTS_SCHEMA,
    "calendar_events": CALENDAR_SCHEMA,
    "alert_rules": ALERT_RULES_SCHEMA,
    "model_configs": MODEL_CONFIGS_SCHEMA,
}

# One schema for rows of either log, used by the typed scan.
LOG_ROW_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    *_PROFILE,
])
