"""The distributed two-arm statistics against plain NumPy formulas on the same units."""

import numpy as np
import pytest
from feedpulse.plans import experiments as jobs


@pytest.fixture(scope="module")
def units(spark, sf001):
    return jobs.experiment_units(spark, sf001).toPandas()


def _arms(df, col):
    return (df[df.arm == "control"][col].to_numpy(float), df[df.arm == "test"][col].to_numpy(float))


def _welch(c, t):
    a, b = t.var(ddof=1) / len(t), c.var(ddof=1) / len(c)
    se = np.sqrt(a + b)
    tt = (t.mean() - c.mean()) / se
    df = (a + b) ** 2 / (a ** 2 / (len(t) - 1) + b ** 2 / (len(c) - 1))
    return tt, df


def test_levene(spark, sf001, units):
    got = {(r.experiment_id, r.value_name): r for r in jobs.levene_test(spark, sf001).collect()}
    for exp, df in units.groupby("experiment_id"):
        c, t = _arms(df, "ctr")
        zc, zt = np.abs(c - np.median(c)), np.abs(t - np.median(t))
        z = np.concatenate([zc, zt])
        n = len(z)
        num = len(zc) * (zc.mean() - z.mean()) ** 2 + len(zt) * (zt.mean() - z.mean()) ** 2
        den = ((zc - zc.mean()) ** 2).sum() + ((zt - zt.mean()) ** 2).sum()
        w = (n - 2) * num / den
        assert abs(got[(exp, "ctr")].statistic - w) < 1e-9


def test_mann_whitney(spark, sf001, units):
    got = {r.experiment_id: r for r in jobs.mann_whitney(spark, sf001).collect()}
    for exp, df in units.groupby("experiment_id"):
        ranks = df.ctr.rank(method="average")
        n_t, n_c = int((df.arm == "test").sum()), int((df.arm == "control").sum())
        u = ranks[df.arm == "test"].sum() - n_t * (n_t + 1) / 2
        n = n_t + n_c
        ties = df.ctr.value_counts().to_numpy(float)
        var = n_t * n_c / 12 * ((n + 1) - (ties ** 3 - ties).sum() / (n * (n - 1)))
        z = (abs(u - n_t * n_c / 2) - 0.5) / np.sqrt(var)
        r = got[exp]
        assert abs(r.u - u) < 1e-9 and abs(r.z - z) < 1e-9
        assert abs(r.cles - u / (n_t * n_c)) < 1e-12


def test_cuped_pooled(spark, sf001, units):
    cov = jobs.pre_period_covariate(spark, sf001).toPandas()
    got = {r.experiment_id: r for r in jobs.cuped(spark, sf001).collect()}
    merged = units.merge(cov, on=["experiment_id", "arm", "user_id"])
    for exp, df in merged.groupby("experiment_id"):
        x, y = df.hist_ctr.to_numpy(float), df.ctr.to_numpy(float)
        theta = np.cov(x, y, ddof=1)[0, 1] / x.var(ddof=1) if x.var(ddof=1) > 0 else 0.0
        adj = y - theta * (x - x.mean())
        r = got[exp]
        assert abs(r.theta - theta) < 1e-9
        assert abs(r.variance_reduction - (1 - adj.var(ddof=1) / y.var(ddof=1))) < 1e-9
        c, t = adj[df.arm.to_numpy() == "control"], adj[df.arm.to_numpy() == "test"]
        tt, _ = _welch(c, t)
        assert abs(r.welch_t - tt) < 1e-9


def test_quantile_segments_counts(spark, sf001, units):
    got = jobs.quantile_segments(spark, sf001).toPandas()
    assert got.users.sum() == len(units)
    for (exp, arm), df in units.groupby(["experiment_id", "arm"]):
        q1, q2 = np.quantile(df.views, [1 / 3, 2 / 3])
        low = int((df.views <= q1).sum())
        part = got[(got.experiment_id == exp) & (got.arm == arm) & (got.views_segment == "low")]
        assert int(part.users.sum()) == low


def _bucket_ctrs(df, salt, n=50):
    import hashlib

    bucket = [int(hashlib.md5(f"{u}-{salt}".encode()).hexdigest(), 16) % n for u in df.user_id]
    agg = df.assign(bucket=bucket).groupby(["arm", "bucket"])[["likes", "views"]].sum().reset_index()
    agg = agg[agg.views > 0]
    return agg.assign(value=agg.likes / agg.views)


def test_bucket_test_from_stored_table_equals_planned(spark, sf001):
    from conftest import rows_of
    from feedpulse.operators import experiments as ex
    from feedpulse.sources import Tables

    planned = ex.bucket_test(jobs.experiment_units(spark, sf001), Tables(spark, sf001).experiments)
    assert rows_of(jobs.bucket_test(spark, sf001)) == rows_of(planned)


@pytest.mark.parametrize("mode", ["pooled", "per_arm"])
def test_cuped_from_stored_pairs_equals_planned(spark, sf001, mode):
    from conftest import rows_of
    from feedpulse.operators import experiments as ex

    units = jobs.experiment_units(spark, sf001)
    planned = ex.cuped(units, jobs.pre_period_covariate(spark, sf001), mode)
    assert rows_of(jobs.cuped(spark, sf001, mode)) == rows_of(planned)
