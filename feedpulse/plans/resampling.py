"""Resampling jobs over the experiment units of every configured experiment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import experiments as ex
from feedpulse.operators import resampled_tests as rt
from feedpulse.plans.defaults import LOG_START
from feedpulse.session import apply_job_conf
from feedpulse.sources import Tables
from feedpulse.sources.logs import feed_events


def _every(spark: SparkSession, root: str, test: Callable[[DataFrame], DataFrame], *counts: str) -> DataFrame:
    """Apply ``test`` to the units of all experiments; each experiment has a row, whether users took part or not."""
    t = Tables(spark, root)
    units = ex.experiment_units(feed_events(t.feed, LOG_START, None), t.experiments).select(
        "experiment_id", "arm", "user_id", "likes", "views", "ctr")
    return ex.every_experiment(test(units), t.experiments, counts)


def bootstrap_mean_diff(spark: SparkSession, root: str, reps: int = 9999, seed: int = 42) -> DataFrame:
    """BCa interval for the difference of mean unit CTR."""
    apply_job_conf(spark)
    return _every(spark, root, lambda units: rt.bootstrap_mean_diff(units, "ctr", reps, 0.95, seed))


def bootstrap_ratio_diff(spark: SparkSession, root: str, reps: int = 10000, level: float = 0.95,
                         seed: int = 42) -> DataFrame:
    """Percentile bootstrap interval for the pooled-CTR difference."""
    apply_job_conf(spark)
    return _every(spark, root, lambda units: rt.bootstrap_ratio_diff(units, reps, level, seed))


def poisson_bootstrap(spark: SparkSession, root: str, reps: int = 9999, seed: int = 42) -> DataFrame:
    """Poisson-weighted bootstrap of the pooled-CTR difference."""
    apply_job_conf(spark)
    return _every(spark, root, lambda units: rt.poisson_bootstrap(units, reps, 0.95, seed))


def permutation_test(spark: SparkSession, root: str, reps: int = 10000, seed: int = 42) -> DataFrame:
    """Permutation p-value of the mean-CTR difference at fixed arm sizes."""
    apply_job_conf(spark)
    return _every(spark, root, lambda units: rt.permutation_test(units, "ctr", reps, seed))


def aa_calibration(spark: SparkSession, root: str, reps: int = 10000, alpha: float = 0.05,
                   seed: int = 42) -> DataFrame:
    """False-positive rate of the linearized-likes Welch test under relabelling."""
    apply_job_conf(spark)
    return _every(spark, root, lambda units: rt.aa_calibration(units, reps, alpha, seed), "reps")


def pvalue_distribution(spark: SparkSession, root: str, reps: int = 10000, bins: int = 30,
                        seed: int = 42) -> DataFrame:
    """Histogram and ECDF of relabelled A/A p-values."""
    apply_job_conf(spark)
    return rt.pvalue_distribution(_every(spark, root, lambda units: rt.aa_replicates(units, reps, seed)), bins)


def bootstrap_power(spark: SparkSession, root: str, reps: int = 10000, alpha: float = 0.05,
                    seed: int = 42) -> DataFrame:
    """Simulated power to detect each experiment's minimum effect."""
    apply_job_conf(spark)
    effects = Tables(spark, root).experiments.select("experiment_id", F.col("min_effect").alias("effect"))
    return _every(spark, root, lambda units: rt.bootstrap_power(units, effects, reps, alpha, seed), "control_users", "test_users")
