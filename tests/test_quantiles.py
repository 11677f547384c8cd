"""Distributed exact quantiles against NumPy on made-up values with ties and odd sizes."""

import numpy as np
import pytest

from feedpulse.operators.quantiles import exact_median, exact_quantiles, value_counts


@pytest.mark.parametrize("n,buckets", [(1, 4), (2, 4), (7, 3), (1000, 16), (5001, 64)])
def test_matches_numpy(spark, n, buckets):
    rng = np.random.default_rng(n)
    values = np.round(rng.gamma(2.0, 3.0, n), 1)  # rounding makes ties
    df = spark.createDataFrame([("g", float(v)) for v in values] + [("h", float(v) * 2) for v in values[: max(1, n // 2)]],
                               "k string, x double")
    probs = [0.0, 1 / 3, 0.25, 0.5, 2 / 3, 0.75, 1.0]
    got = {(r.k, round(r.p, 9)): r.q for r in exact_quantiles(value_counts(df, ["k"], "x"), ["k"], probs, buckets).collect()}
    for key, vals in (("g", values), ("h", values[: max(1, n // 2)] * 2)):
        for p in probs:
            assert abs(got[(key, round(p, 9))] - float(np.quantile(vals, p))) < 1e-9


def test_median_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("a", 10.0), ("a", 2.0)], "k string, x double")
    assert exact_median(df, ["k"], "x").first()["median"] == 2.5
