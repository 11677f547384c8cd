"""Resampling kernels against brute force, and independence from partitioning."""

import itertools
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from feedpulse.operators import resampled_tests as rt
from feedpulse.operators import resampling as rs
from feedpulse.plans import resampling as jobs


def _units(spark, rng, n_c=40, n_t=50, shift=0.0):
    """Experiment units made up for a test, with an optional CTR shift in the test arm."""
    rows = []
    uid = 0
    for arm, n in (("control", n_c), ("test", n_t)):
        for _ in range(n):
            views = int(rng.integers(1, 30))
            likes = int(rng.binomial(views, min(0.9, 0.2 + (shift if arm == "test" else 0.0))))
            rows.append((1, arm, uid, likes, views, likes / views))
            uid += 1
    return spark.createDataFrame(rows, "experiment_id long, arm string, user_id long, likes long, views long, ctr double")


def test_permutation_matches_exact_enumeration(spark):
    rng = np.random.default_rng(3)
    units = _units(spark, rng, 4, 4, shift=0.2)
    pdf = units.toPandas()
    x = pdf.ctr.to_numpy()
    obs = x[pdf.arm == "test"].mean() - x[pdf.arm == "control"].mean()
    hits = total = 0
    for test_idx in itertools.combinations(range(8), 4):
        mask = np.zeros(8, bool)
        mask[list(test_idx)] = True
        d = x[mask].mean() - x[~mask].mean()
        hits += abs(d) >= abs(obs) - 1e-12
        total += 1
    exact = hits / total
    got = rt.permutation_test(units, reps=4000, seed=7).first()
    assert abs(got.observed_diff - obs) < 1e-12
    assert abs(got.p_value - exact) < 0.03


def test_ratio_bootstrap_close_to_numpy(spark):
    rng = np.random.default_rng(5)
    units = _units(spark, rng, 60, 70, shift=0.05)
    pdf = units.toPandas()
    gen = np.random.default_rng(11)
    stats = []
    arms = {a: pdf[pdf.arm == a][["likes", "views"]].to_numpy(float) for a in ("control", "test")}
    for _ in range(4000):
        r = {a: v[gen.integers(0, len(v), len(v))] for a, v in arms.items()}
        stats.append(r["test"][:, 0].sum() / r["test"][:, 1].sum() - r["control"][:, 0].sum() / r["control"][:, 1].sum())
    lo, hi = np.percentile(stats, [2.5, 97.5])
    got = rt.bootstrap_ratio_diff(units, reps=4000, seed=1).first()
    width = hi - lo
    assert abs(got.ci_low - lo) < 0.1 * width and abs(got.ci_high - hi) < 0.1 * width


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(9)
    units = _units(spark, rng, 30, 35)
    a = rt.bootstrap_ratio_diff(units.repartition(1), reps=300, seed=3).collect()
    b = rt.bootstrap_ratio_diff(units.repartition(7, "user_id"), reps=300, seed=3).collect()
    assert a == b
    p1 = rt.poisson_bootstrap(units.repartition(2), reps=300, seed=3).collect()
    p2 = rt.poisson_bootstrap(units.repartition(5), reps=300, seed=3).collect()
    assert p1 == p2


def test_poisson_weights_moments():
    w = rs.poisson_weights(1, 1, np.arange(2000), np.arange(200))
    assert abs(w.mean() - 1) < 0.02 and abs(w.var() - 1) < 0.05
    again = rs.poisson_weights(1, 1, np.arange(1000, 2000), np.arange(200))
    assert np.array_equal(w[:, 1000:], again)


def test_poisson_block_holds_few_weights_at_once():
    users, x = np.arange(20_000), np.ones((20_000, 2))
    tracemalloc.start()
    sums = rs.poisson_block_sums(x, users, 1, 1, 300)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    assert np.array_equal(sums[:, 0], rs.poisson_weights(1, 1, users, np.arange(300)).sum(axis=1))


def test_bca_contains_observed(spark):
    rng = np.random.default_rng(2)
    units = _units(spark, rng, 50, 50, shift=0.1)
    row = rt.bootstrap_mean_diff(units, reps=2000, seed=4).first()
    assert row.ci_low < row.diff < row.ci_high


def test_aa_and_pvalue_distribution(spark, sf001):
    aa = jobs.aa_calibration(spark, sf001, reps=2000).collect()
    assert len(aa) == 3
    assert all(0.0 <= r.false_positive_rate <= 0.15 for r in aa)
    dist = jobs.pvalue_distribution(spark, sf001, reps=500)
    shares = dist.groupBy("experiment_id").agg(F.sum("share").alias("s"), F.max("ecdf").alias("e")).collect()
    assert all(abs(r.s - 1) < 1e-9 and r.e == 1.0 for r in shares)


def test_power_and_intervals_on_tables(spark, sf001):
    pw = jobs.bootstrap_power(spark, sf001, reps=500).collect()
    assert len(pw) == 3 and all(0 <= r.power <= 1 and r.sd_effect >= 0 for r in pw)
    pb = jobs.poisson_bootstrap(spark, sf001, reps=500).collect()
    assert all(r.ci_low <= r.ci_high for r in pb)


def test_aa_rate_near_alpha_on_null_data(spark):
    rng = np.random.default_rng(33)
    units = _units(spark, rng, 300, 300)
    row = rt.aa_calibration(units, reps=3000, seed=2).first()
    assert abs(row.false_positive_rate - 0.05) < 0.02
    assert abs(row.mean_p - 0.5) < 0.05


def test_power_grows_with_the_planted_effect(spark):
    rng = np.random.default_rng(44)
    units = _units(spark, rng, 200, 200)
    effects = spark.createDataFrame([(1, 0.0)], "experiment_id long, effect double")
    null = rt.bootstrap_power(units, effects, reps=1500, seed=3).first()
    big = rt.bootstrap_power(units, spark.createDataFrame([(1, 0.2)], "experiment_id long, effect double"),
                             reps=1500, seed=3).first()
    assert null.power < 0.5 and big.power > 0.95
    assert big.mean_effect > null.mean_effect and null.control_users == 200


def test_draws_ignore_other_experiments_and_row_order(spark):
    """Made-up users, some in both arms: an experiment's sums depend on its own rows and the seed only."""
    from feedpulse.operators.resampling import bootstrap_sums, relabel_sums

    rows = [(1, arm, user, float(user % 5), float(5 + user % 7)) for arm in ("control", "test") for user in range(60)]
    other = [(2, "control", user, 1.0, float(user)) for user in range(500)] + [(2, "test", 1, 1.0, 2.0)]
    columns = "experiment_id long, arm string, user_id long, likes double, views double"
    alone, beside = (spark.createDataFrame(r, columns) for r in (rows, (other + rows)[::-1]))
    for sums in (bootstrap_sums, relabel_sums):
        want = sums(alone, ["likes", "views"], 700, 3)
        got = sums(beside.repartition(5), ["likes", "views"], 700, 3).where("experiment_id = 1")
        assert sorted(got.collect()) == sorted(want.collect()) and want.select("rep").distinct().count() == 700
