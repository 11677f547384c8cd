"""Experiment units and tests: reference SQL, hand-worked cases and statistics laws."""

import pytest
from pyspark.sql import functions as F
from feedpulse.operators import experiments as ex
from feedpulse.plans import experiments as jobs

from conftest import assert_same

CASES = [
    (jobs.experiment_units, jobs.EXPERIMENT_UNITS_SQL),
    (jobs.experiment_user_days, jobs.EXPERIMENT_USER_DAYS_SQL),
    (jobs.arm_daily_metrics, jobs.ARM_DAILY_METRICS_SQL),
    (jobs.arm_moments, jobs.ARM_MOMENTS_SQL),
    (jobs.smoothed_ctr, jobs.SMOOTHED_CTR_SQL),
    (jobs.assign_bucket, jobs.ASSIGN_BUCKET_SQL),
    (jobs.covariate_balance, jobs.COVARIATE_BALANCE_SQL),
    (jobs.ctr_histogram, jobs.CTR_HISTOGRAM_SQL),
    (jobs.quantile_segments, jobs.QUANTILE_SEGMENTS_SQL),
    (jobs.pre_period_covariate, jobs.PRE_PERIOD_COVARIATE_SQL),
    (jobs.post_stratify, jobs.POST_STRATIFY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_bucket_examples(spark):
    users = spark.range(1, 9).withColumnRenamed("id", "user_id")
    a = [r.bucket for r in ex.assign_bucket(users, "exp_mess_1", 4).orderBy("user_id").collect()]
    b = [r.bucket for r in ex.assign_bucket(users, "exp_1", 50).orderBy("user_id").collect()]
    assert a == [0, 2, 3, 3, 3, 2, 3, 1]
    assert b == [7, 7, 17, 9, 6, 6, 44, 36]


def _units(spark):
    """The hand-worked units: made up for the test."""
    rows = [(1, "control", 1, 1, 10), (1, "control", 2, 3, 10), (1, "control", 3, 4, 20),
            (1, "test", 4, 3, 10), (1, "test", 5, 4, 10), (1, "test", 6, 7, 20)]
    df = spark.createDataFrame(rows, "experiment_id long, arm string, user_id long, likes long, views long")
    return df.withColumn("ctr", F.col("likes") / F.col("views"))


def test_readout_case(spark):
    row = ex.experiment_readout(_units(spark)).first()
    assert row.control_users == 3 and row.test_users == 3
    assert row.test_used in ("student", "welch") and 0 < row.p_value < 1


def test_mann_whitney_small(spark):
    df = spark.createDataFrame([(1, "control", 1.0), (1, "control", 2.0), (1, "test", 2.0), (1, "test", 3.0)],
                               "experiment_id long, arm string, value double")
    row = ex.mann_whitney_test(df, ["experiment_id"]).first()
    # ranks: 1, 2.5, 2.5, 4 -> test rank sum 6.5, u = 3.5
    assert row.u == 3.5 and row.cles == 3.5 / 4


def test_statistics_shapes(spark, sf001):
    assert jobs.check_split(spark, sf001).count() == 3
    tt = jobs.t_test(spark, sf001).collect()
    assert len(tt) == 6 and all(0 <= r.p_value <= 1 and 0 <= r.power <= 1 for r in tt)
    assert all(r.ci_low <= r.diff <= r.ci_high for r in tt)
    mw = jobs.mann_whitney(spark, sf001).collect()
    assert all(0 <= r.p_value <= 1 and abs(r.rank_biserial - (2 * r.cles - 1)) < 1e-12 for r in mw)
    dm = jobs.delta_method(spark, sf001).collect()
    assert len(dm) == 3 and all(r.control_variance > 0 for r in dm)
    lv = jobs.levene_test(spark, sf001).collect()
    assert len(lv) == 9


def test_histogram_and_balance(spark, sf001):
    h = jobs.ctr_histogram(spark, sf001)
    sums = h.groupBy("experiment_id", "arm").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    assert h.where((F.col("bin") < 1) | (F.col("bin") > 50)).count() == 0
    cb = jobs.covariate_balance(spark, sf001).where(F.col("dimension") != "city")
    per = cb.groupBy("experiment_id", "arm", "dimension").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in per)


def test_smoothed_ctr_without_views_is_pooled(spark):
    units = _units(spark).union(spark.createDataFrame([(1, "test", 7, 0, 0, 0.0)], _units(spark).schema))
    out = {r.user_id: r.smoothed_ctr for r in ex.smoothed_ctr(units).collect()}
    assert abs(out[7] - 14 / 40) < 1e-12


def test_cumulative_and_cuped(spark, sf001):
    cp = jobs.cumulative_pvalues(spark, sf001)
    assert cp.count() == 21
    cu = jobs.cuped(spark, sf001).collect()
    assert len(cu) == 3 and all(r.p_value is None or 0 <= r.p_value <= 1 for r in cu)
    pre = jobs.pre_period_covariate(spark, sf001)
    assert pre.where(F.col("hist_ctr").isNull()).count() == 0
    ps = jobs.post_stratify(spark, sf001).collect()
    assert len(ps) == 3
    bt = jobs.bucket_test(spark, sf001).collect()
    assert len(bt) == 3 and all(r.control_buckets <= 50 for r in bt)
