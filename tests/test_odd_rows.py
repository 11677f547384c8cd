"""Jobs on a tiny table set built here, full of odd rows, against hand-worked results."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedpulse.plans import etl, report, warehouse
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

D = dt.datetime


def _profile(uid):
    return dict(gender=uid % 2, age=30, os="iOS", source="ads", country="X", city="Y", exp_group=1)


# Made-up rows for the test: exact repeats, malformed actions, missing and sentinel
# times, a like without a view, a self-message and a message without receiver.
FEED_ROWS = [
    (0, 1, "view", D(2026, 1, 5, 10, 0, 0)),
    (0, 1, "view", D(2026, 1, 5, 10, 0, 0)),   # exact repeat, counts again
    (0, 1, "like", D(2026, 1, 5, 10, 0, 10)),
    (0, 2, " view", D(2026, 1, 5, 11, 0, 0)),  # blank-padded: invalid
    (0, 2, "VIEW", D(2026, 1, 5, 11, 0, 1)),   # wrong case: invalid
    (1, 3, None, D(2026, 1, 5, 12, 0, 0)),     # no action: invalid
    (1, 3, "like", D(2026, 1, 5, 12, 0, 0)),   # like without a view
    (1, 3, "view", None),                      # no time
    (1, 3, "view", D(1970, 1, 1, 0, 0, 0)),    # sentinel time
]
MSG_ROWS = [
    (0, 5, D(2026, 1, 5, 9, 0, 0)),
    (2, 2, D(2026, 1, 5, 9, 30, 0)),           # message to oneself
    (3, None, D(2026, 1, 5, 9, 45, 0)),        # no receiver
    (3, 4, None),                              # no time
]


def _write(root, name, schema, rows, keys):
    cols = {f.name: [] for f in schema.fields}
    for row in rows:
        values = dict(zip(keys, row))
        values.update(_profile(values["user_id"]))
        for f in schema.fields:
            cols[f.name].append(values.get(f.name))
    types = {"user_id": pa.int64(), "post_id": pa.int64(), "receiver_id": pa.int64(), "action": pa.string(),
             "time": pa.timestamp("us"), "gender": pa.int32(), "age": pa.int32(), "os": pa.string(),
             "source": pa.string(), "country": pa.string(), "city": pa.string(), "exp_group": pa.int32()}
    table = pa.table({k: pa.array(v, type=types[k]) for k, v in cols.items()})
    pq.write_table(table, root / f"{name}.parquet")


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    path = tmp_path_factory.mktemp("odd")
    _write(path, "feed_actions", FEED_SCHEMA, FEED_ROWS, ("user_id", "post_id", "action", "time"))
    _write(path, "message_actions", MESSAGE_SCHEMA, MSG_ROWS, ("user_id", "receiver_id", "time"))
    return str(path)


def test_reasons(spark, root, tmp_path):
    got = {(r.log, r.reason): r.rows for r in etl.validate_and_quarantine(spark, root, str(tmp_path / "q")).collect()}
    assert got == {("feed", "ok"): 4, ("feed", "bad_action"): 3, ("feed", "null_time"): 1,
                   ("feed", "sentinel_time"): 1, ("message", "ok"): 2, ("message", "null_receiver"): 1,
                   ("message", "null_time"): 1}


def test_feed_facts(spark, root, tmp_path):
    rows = {r.user_id: r for r in warehouse.fact_daily_feed(spark, root, out_dir=str(tmp_path / "f")).collect()}
    assert (rows[0].views, rows[0].likes, rows[0].posts) == (2, 1, 1)
    assert rows[0].avg_time_between_views == 0.0 and rows[0].avg_view_to_like_seconds == 10.0
    assert (rows[1].views, rows[1].likes, rows[1].avg_view_to_like_seconds) == (0, 1, None)


def test_messenger_facts_with_self_message(spark, root, tmp_path):
    rows = {r.user_id: r for r in warehouse.fact_daily_messenger(spark, root, out_dir=str(tmp_path / "m")).collect()}
    assert set(rows) == {0, 2, 5}
    assert (rows[2].messages_sent, rows[2].messages_received, rows[2].users_sent) == (1, 1, 1)
    assert (rows[5].messages_sent, rows[5].messages_received) == (0, 1)


def test_dau_counts_user_zero(spark, root):
    day = {r.date: r for r in report.dau(spark, root, as_of=dt.date(2026, 1, 5)).collect()}[dt.date(2026, 1, 5)]
    # feed users 0 and 1; senders 0 and 2 (user 3's message has no receiver; 5 only receives)
    assert (day.total_users, day.feed_only_users, day.messenger_only_users, day.both_services_users) == (3, 1, 1, 1)


def test_typed_scan_and_profile(spark, root):
    rows = etl.read_logs_typed(spark, root).collect()
    assert len(rows) == 7 + 3  # NULL and sentinel times are outside the range
    assert sum(1 for r in rows if r.action == " view") == 1
    prof = {r.column_name: r for r in etl.profile_feed_log(spark, root).collect()}
    assert prof["action"].nulls == 1 and prof["action"].distinct_values == 4
    assert prof["user_id"].duplicate_rows == 1 and prof["user_id"].zeros == 5
    assert prof["time"].min_value == "1970-01-01 00:00:00"


def test_dim_users_excludes_receive_only(spark, root):
    users = {r.user_id for r in warehouse.dim_users(spark, root, as_of=dt.date(2026, 1, 5)).collect()}
    assert users == {0, 1, 2}
