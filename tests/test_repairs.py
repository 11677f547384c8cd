"""Hand-worked cases: empty dates, missing columns, late or absent logs, users in both arms."""

from __future__ import annotations

import datetime as dt
import shutil

import numpy as np
import pytest

from feedpulse.operators import experiments as ex
from feedpulse.operators import resampled_tests as rt
from feedpulse.plans import etl
from feedpulse.sources.quality import ValidationError


def copied(root: str, folder, *skip: str) -> str:
    """A copy of the tables without some of them, to which a test can write its own."""
    shutil.copytree(root, folder, copy_function=shutil.copyfile, ignore=lambda _, names: [n for n in names if n.split(".")[0] in skip])
    for path in (folder, *folder.rglob("*")):
        path.chmod(0o755 if path.is_dir() else 0o644)
    return str(folder)


def test_loading_jobs_fail_without_a_required_column(spark, sf0001, tmp_path):
    root = copied(sf0001, tmp_path / "data", "feed_actions")
    spark.read.parquet(f"{sf0001}/feed_actions.parquet").drop("post_id").write.parquet(f"{root}/feed_actions.parquet")
    for job, option in ((etl.validate_and_quarantine, "out_dir"), (etl.daily_warehouse_load, "warehouse_dir")):
        with pytest.raises(ValidationError, match="post_id"):
            job(spark, root, **{option: str(tmp_path / "out")})
    assert not (tmp_path / "out").exists()


def test_backfill_when_messages_start_later(spark, sf0001, tmp_path):
    root = copied(sf0001, tmp_path / "data", "message_actions")
    messages = spark.read.parquet(f"{sf0001}/message_actions.parquet")
    messages.where("time >= '2026-01-20' or time is null").write.parquet(f"{root}/message_actions.parquet")
    out = str(tmp_path / "warehouse")
    rows = etl.warehouse_backfill(spark, root, dt.date(2026, 1, 5), dt.date(2026, 1, 25), out).collect()
    first = min(r["date"] for r in rows if r["table_name"] == "fact_daily_messenger")
    assert first >= dt.date(2026, 1, 20) and min(r["date"] for r in rows) == dt.date(2026, 1, 5)
    timeless = sum(spark.read.parquet(f"{root}/{t}.parquet").where("time is null").count() for t in ("feed_actions", "message_actions"))
    assert spark.read.parquet(f"{out}/quarantine").where("time is null").count() == timeless


def test_rank_test_at_its_mean(spark):
    rows = [("control", 1.0), ("control", 4.0), ("test", 2.0), ("test", 3.0)]
    frame = spark.createDataFrame([(1, a, v) for a, v in rows], "experiment_id int, arm string, value double")
    got = ex.mann_whitney_test(frame, ["experiment_id"]).first()
    assert got["u"] == 2 and got["p_value"] == 1


def test_users_in_both_arms_get_independent_weights(spark):
    draw = np.random.default_rng(1)
    rows = [(1, arm, u, int(v), int(v) + 5) for u, v in enumerate(draw.integers(0, 9, 300)) for arm in ("control", "test")]
    units = spark.createDataFrame(rows, "experiment_id bigint, arm string, user_id bigint, likes bigint, views bigint")
    got = rt.poisson_bootstrap(units, reps=300, seed=3).first().asDict()
    assert got["ci_high"] - got["ci_low"] > 0.01
