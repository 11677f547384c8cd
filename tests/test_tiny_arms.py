"""Experiments with empty or tiny arms beside an ordinary one: each query answers for every experiment."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from feedpulse.operators import resampled_tests as rt
from feedpulse.plans import experiments, resampling
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

# Users per arm (control, test) of each experiment.
ARMS = {1: (40, 45), 2: (0, 30), 3: (1, 30), 4: (3, 3), 5: (0, 0)}
FIRST_DAY = dt.date(2026, 2, 2)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up settings and feed rows; every experiment has its own week and groups."""
    folder = str(tmp_path_factory.mktemp("arms"))
    draw = np.random.default_rng(2)
    settings, rows = [], []
    for number, sizes in ARMS.items():
        start = FIRST_DAY + dt.timedelta(days=7 * number)
        settings.append((number, f"test {number}", f"salt{number}", 50, 2 * number, 2 * number + 1, start, start + dt.timedelta(days=6),
                         start - dt.timedelta(days=7), start - dt.timedelta(days=1), 0.05))
        for arm, size in enumerate(sizes):
            for user in range(size):
                at = dt.datetime.combine(start, dt.time(12)) + dt.timedelta(days=int(draw.integers(7)))
                profile = (user % 2, 20 + user % 40, "iOS", "ads", "X", "Y", 2 * number + arm)
                before = at - dt.timedelta(days=7)
                rows += [(1000 * number + 100 * arm + user, post, action, before, *profile) for post, action in enumerate(("view", "view", "like")[user % 2:])]
                for action, count in (("view", draw.integers(2, 30)), ("like", draw.integers(0, 3))):
                    rows += [(1000 * number + 100 * arm + user, post, action, at, *profile) for post in range(int(count))]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{folder}/feed_actions.parquet")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{folder}/message_actions.parquet")
    spark.createDataFrame(settings, "experiment_id bigint, name string, salt string, n_buckets int, control_group int, test_group int, "
                          "start_date date, end_date date, pre_start date, pre_end date, min_effect double"
                          ).write.parquet(f"{folder}/experiments.parquet")
    return folder


ONE_ROW = {
    "check_split": experiments.check_split, "levene_test": experiments.levene_test, "t_test": experiments.t_test,
    "mann_whitney": experiments.mann_whitney, "delta_method": experiments.delta_method, "bucket_test": experiments.bucket_test,
    "cuped": experiments.cuped, "experiment_readout": experiments.experiment_readout,
    "bootstrap_mean_diff": resampling.bootstrap_mean_diff, "bootstrap_ratio_diff": resampling.bootstrap_ratio_diff,
    "poisson_bootstrap": resampling.poisson_bootstrap, "permutation_test": resampling.permutation_test,
    "aa_calibration": resampling.aa_calibration, "bootstrap_power": resampling.bootstrap_power,
    "pvalue_distribution": resampling.pvalue_distribution,
}


@pytest.mark.parametrize("name", ONE_ROW)
def test_every_experiment_has_its_rows(spark, root, name):
    options = {"reps": 300} if ONE_ROW[name].__module__ == resampling.__name__ else {}
    rows = ONE_ROW[name](spark, root, **options).collect()
    assert {r["experiment_id"] for r in rows} == set(ARMS)
    per = {n: sum(r["experiment_id"] == n for r in rows) for n in ARMS}
    assert len(set(per.values())) == 1
    assert all(v is not None and v == v for r in rows if r["experiment_id"] == 1 for v in r)


def test_power_uses_the_real_control(spark):
    """Few units with very unequal views: linearized likes and the added effect come from the control as it is."""
    units = [("control", i, i % 3, v) for i, v in enumerate((1, 2, 60, 3, 5, 80))] + [("test", 10 + i, i % 4, v) for i, v in enumerate((2, 9, 4, 50, 1))]
    frame = spark.createDataFrame([(1, *u) for u in units], "experiment_id bigint, arm string, user_id bigint, likes bigint, views bigint")
    effects = spark.createDataFrame([(1, 0.3)], "experiment_id bigint, effect double")
    got = rt.bootstrap_power(frame, effects, reps=20_000, seed=1).first()
    arms = {a: np.array([u[2:] for u in units if u[0] == a], float) for a in ("control", "test")}
    ratio, views = arms["control"][:, 0].sum() / arms["control"][:, 1].sum(), arms["control"][:, 1].mean()
    lin = {a: x[:, 0] - ratio * x[:, 1] for a, x in arms.items()}
    spread = np.sqrt(sum(x.var() / len(x) for x in lin.values()))
    assert abs(got["mean_effect"] - (lin["test"].mean() - lin["control"].mean() + 0.3 * views)) < 0.05 * spread
    assert abs(got["sd_effect"] - spread) < 0.05 * spread
