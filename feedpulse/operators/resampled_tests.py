"""Resampling-based experiment tests built on the kernels in ``resampling``.

Replicate statistics are one row per (experiment, replicate); intervals and
rates aggregate those rows per experiment. Sorted replicate arrays are bounded
by the number of replicates, not by the data. A figure that an empty or tiny arm
leaves undefined is NULL, and other experiments are not affected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.distributions import norm_ppf
from feedpulse.functions.stat_udfs import norm_cdf, norm_quantile, t_two_sided_p
from feedpulse.operators.resampling import (bootstrap_sums, by_arm, poisson_sums, quantile_of_sorted,
                                            relabel_sums)

SECOND_MOMENTS = ["likes", "views", "l2", "v2", "lv"]
# Sums in another order differ by this much at most; such statistics count as equal.
_ROUNDING = 1e-12


def _arm_totals(units: DataFrame, value: str | None = None) -> DataFrame:
    cols = [F.count_if(F.col("arm") == "control").alias("n_c"), F.count_if(F.col("arm") == "test").alias("n_t")]
    for name in ("likes", "views"):
        cols += [F.sum(F.when(F.col("arm") == "control", F.col(name))).cast("double").alias(f"{name}_c_all"),
                 F.sum(F.when(F.col("arm") == "test", F.col(name))).cast("double").alias(f"{name}_t_all")]
    if value:
        cols += [F.avg(F.when(F.col("arm") == "control", F.col(value))).alias("mean_c"),
                 F.avg(F.when(F.col("arm") == "test", F.col(value))).alias("mean_t")]
    return units.groupBy("experiment_id").agg(*cols)


def _with_moments(units: DataFrame) -> DataFrame:
    return units.withColumn("l2", F.col("likes") * F.col("likes")).withColumn(
        "v2", F.col("views") * F.col("views")).withColumn("lv", F.col("likes") * F.col("views"))


def _interval(stats: DataFrame, lo_q, hi_q) -> DataFrame:
    per = stats.groupBy("experiment_id").agg(F.array_sort(F.collect_list("stat")).alias("_sorted"))
    return per.select("experiment_id", quantile_of_sorted("_sorted", lo_q).alias("ci_low"),
                      quantile_of_sorted("_sorted", hi_q).alias("ci_high"))


def _ratio_result(reps_df: DataFrame, units: DataFrame, level: float) -> DataFrame:
    stat = reps_df.select("experiment_id", (F.try_divide("likes_t", "views_t")
                                            - F.try_divide("likes_c", "views_c")).alias("stat"))
    ci = _interval(stat, (1 - level) / 2, (1 + level) / 2)
    obs = _arm_totals(units).select(
        "experiment_id", (F.try_divide("likes_t_all", "views_t_all") - F.try_divide("likes_c_all", "views_c_all"))
        .alias("observed_diff"))
    out = obs.join(ci, "experiment_id")
    return out.withColumn("significant", (F.col("ci_low") > 0) | (F.col("ci_high") < 0))


def bootstrap_ratio_diff(units: DataFrame, reps: int = 10000, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Percentile interval of the pooled-CTR difference, resampling each arm at its size."""
    sums = by_arm(bootstrap_sums(units, ["likes", "views"], reps, seed), ["likes", "views"])
    return _ratio_result(sums, units, level).select("experiment_id", "observed_diff", "ci_low", "ci_high",
                                                    "significant")


def poisson_bootstrap(units: DataFrame, reps: int = 9999, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Poisson(1)-weighted bootstrap of the pooled-CTR difference."""
    sums = by_arm(poisson_sums(units, ["likes", "views"], reps, seed), ["likes", "views"])
    return _ratio_result(sums, units, level).select("experiment_id", "observed_diff", "ci_low", "ci_high",
                                                    "significant")


def bootstrap_mean_diff(units: DataFrame, value: str = "ctr", reps: int = 9999, level: float = 0.95,
                        seed: int = 42) -> DataFrame:
    """BCa interval of the difference of arm means of ``value``.

    Acceleration comes from the jackknife over units in closed form: removing a
    unit from arm a moves that arm's mean by (mean_a - x) / (n_a - 1), so the
    jackknife sums need only each arm's second and third central moments.
    """
    x = units.select("experiment_id", "arm", "user_id", F.col(value).cast("double").alias("x"))
    sums = by_arm(bootstrap_sums(x, ["x"], reps, seed), ["x"])
    sizes = _arm_totals(x.withColumn("likes", F.lit(0)).withColumn("views", F.lit(0)))
    reps_df = sums.join(F.broadcast(sizes.select("experiment_id", "n_c", "n_t")), "experiment_id").select(
        "experiment_id", (F.try_divide("x_t", "n_t") - F.try_divide("x_c", "n_c")).alias("stat"))
    means = x.groupBy("experiment_id", "arm").agg(F.avg("x").alias("m"), F.count("*").alias("n"))
    cm = x.join(F.broadcast(means), ["experiment_id", "arm"]).withColumn("d", F.col("x") - F.col("m"))
    sign = F.when(F.col("arm") == "test", 1.0).otherwise(-1.0)
    jk = cm.groupBy("experiment_id", "arm", "n").agg(F.sum(F.pow("d", 3)).alias("d3"), F.sum(F.pow("d", 2)).alias("d2"))
    acc = jk.groupBy("experiment_id").agg(
        F.sum(sign * F.col("d3") / F.pow(F.col("n"), 3)).alias("num"),
        F.sum(F.col("d2") / F.pow(F.col("n"), 2)).alias("den"))
    acc = acc.select("experiment_id", F.when(F.col("den") > 0, F.col("num") / (6 * F.pow(F.col("den"), 1.5)))
                     .otherwise(0.0).alias("a"))
    obs = means.groupBy("experiment_id").agg(
        (F.max(F.when(F.col("arm") == "test", F.col("m"))) - F.max(F.when(F.col("arm") == "control", F.col("m"))))
        .alias("diff"))
    per = reps_df.join(obs, "experiment_id").groupBy("experiment_id", "diff").agg(
        F.array_sort(F.collect_list("stat")).alias("_sorted"),
        ((F.count_if(F.col("stat") < F.col("diff") - _ROUNDING) + F.count_if(F.col("stat") <= F.col("diff") + _ROUNDING))
         / (2.0 * F.count("*"))).alias("_share"))
    per = per.join(acc, "experiment_id").withColumn("z0", norm_quantile(F.col("_share")))
    alpha = (1 - level) / 2

    def adjusted(z: float) -> Column:
        zz = F.col("z0") + F.lit(z)
        return norm_cdf(F.col("z0") + zz / (1 - F.col("a") * zz))

    z_lo = float(norm_ppf(alpha))
    per = per.withColumn("_a1", adjusted(z_lo)).withColumn("_a2", adjusted(-z_lo))
    return per.select("experiment_id", "diff", quantile_of_sorted("_sorted", F.col("_a1")).alias("ci_low"),
                      quantile_of_sorted("_sorted", F.col("_a2")).alias("ci_high"))


def permutation_test(units: DataFrame, value: str = "ctr", reps: int = 10000, seed: int = 42) -> DataFrame:
    """Share of relabellings whose |mean difference| reaches the observed one (no +1)."""
    x = units.select("experiment_id", "arm", "user_id", F.col(value).cast("double").alias("x"))
    sums = relabel_sums(x, ["x"], reps, seed)
    tot = x.groupBy("experiment_id").agg(
        F.sum("x").alias("total"), F.count_if(F.col("arm") == "test").alias("n_t"),
        F.count_if(F.col("arm") == "control").alias("n_c"),
        (F.avg(F.when(F.col("arm") == "test", F.col("x"))) - F.avg(F.when(F.col("arm") == "control", F.col("x"))))
        .alias("observed_diff"))
    r = sums.join(F.broadcast(tot), "experiment_id").withColumn(
        "d", F.try_divide("s_x", "n_t") - F.try_divide(F.col("total") - F.col("s_x"), F.col("n_c")))
    hit = F.abs(F.col("d")) >= F.abs(F.col("observed_diff")) - _ROUNDING
    return r.groupBy("experiment_id", "observed_diff").agg(F.avg(hit.cast("double")).alias("p_value"))


def _welch_from_sums(n_c, s_c, q_c, n_t, s_t, q_t) -> dict[str, Column]:
    m_c, m_t = F.try_divide(s_c, n_c), F.try_divide(s_t, n_t)
    a = F.try_divide(F.try_divide(q_t - s_t * m_t, n_t - 1), n_t)
    b = F.try_divide(F.try_divide(q_c - s_c * m_c, n_c - 1), n_c)
    t = F.when(a + b > 0, F.try_divide(m_t - m_c, F.sqrt(a + b)))
    df = F.when(a + b > 0, F.try_divide(F.pow(a + b, 2), F.try_divide(F.pow(a, 2), n_t - 1) + F.try_divide(F.pow(b, 2), n_c - 1)))
    return {"diff": m_t - m_c, "t": t, "df": df}


def _rejected(alpha: float) -> Column:
    """Share of all replicates with a p-value below ``alpha``; NULL if none has a p-value."""
    return F.when(F.count("p_value") > 0, F.count_if(F.col("p_value") < alpha) / F.count("*"))


def aa_replicates(units: DataFrame, reps: int = 10000, seed: int = 42) -> DataFrame:
    """Per (experiment, rep): the linearized-likes Welch p-value after relabelling."""
    u = _with_moments(units)
    sums = relabel_sums(u, SECOND_MOMENTS, reps, seed)
    tot = u.groupBy("experiment_id").agg(
        F.count_if(F.col("arm") == "test").alias("n_t"), F.count_if(F.col("arm") == "control").alias("n_c"),
        *[F.sum(s).cast("double").alias(f"{s}_all") for s in SECOND_MOMENTS])
    r = sums.join(F.broadcast(tot), "experiment_id")
    t_ = {s: F.col(f"s_{s}") for s in SECOND_MOMENTS}
    c_ = {s: F.col(f"{s}_all") - F.col(f"s_{s}") for s in SECOND_MOMENTS}
    g = F.try_divide(c_["likes"], c_["views"])
    s_c = c_["likes"] - g * c_["views"]
    q_c = c_["l2"] - 2 * g * c_["lv"] + g * g * c_["v2"]
    s_t = t_["likes"] - g * t_["views"]
    q_t = t_["l2"] - 2 * g * t_["lv"] + g * g * t_["v2"]
    w = _welch_from_sums(F.col("n_c"), s_c, q_c, F.col("n_t"), s_t, q_t)
    out = r.select("experiment_id", "rep", w["t"].alias("t"), w["df"].alias("df"))
    return out.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))


def aa_calibration(units: DataFrame, reps: int = 10000, alpha: float = 0.05, seed: int = 42) -> DataFrame:
    p = aa_replicates(units, reps, seed)
    return p.groupBy("experiment_id").agg(
        _rejected(alpha).alias("false_positive_rate"),
        F.avg("p_value").alias("mean_p"), F.count("*").alias("reps"))


def pvalue_distribution(replicates: DataFrame, bins: int = 30) -> DataFrame:
    """Density histogram and ECDF of replicate p-values on equal bins of [0, 1]."""
    k = F.least(F.floor(F.col("p_value") * bins).cast("int") + 1, F.lit(bins))
    counts = replicates.where(F.col("p_value").isNotNull()).groupBy("experiment_id", k.alias("bin")).agg(
        F.count("*").alias("n"))
    totals = replicates.groupBy("experiment_id").agg(F.count("*").alias("reps"))
    grid = totals.select("experiment_id", "reps", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["experiment_id", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # One partition per experiment with one row per bin: bounded by the bin count.
    running = F.sum("n").over(Window.partitionBy("experiment_id").orderBy("bin")
                              .rowsBetween(Window.unboundedPreceding, 0))
    share = F.col("n") / F.col("reps")
    return out.select(
        "experiment_id", F.col("bin").cast("int"), ((F.col("bin") - 1) / bins).alias("bin_start"),
        (F.col("bin") / float(bins)).alias("bin_end"), share.alias("share"), (share * bins).alias("density"),
        F.when(F.col("bin") == bins, 1.0).otherwise(running / F.col("reps")).alias("ecdf"))


def bootstrap_power(units: DataFrame, effects: DataFrame, reps: int = 10000, alpha: float = 0.05,
                    seed: int = 42) -> DataFrame:
    """Rejection rate of the linearized-likes Welch test with ``effect`` added to
    the test arm, over bootstrap resamples of the real arms.

    ``effects`` has (experiment_id, effect). The control's CTR, by which likes are
    linearized, and its mean views, by which the effect is scaled, are those of the
    real control, the same in every replicate.
    """
    u = _with_moments(units)
    sums = by_arm(bootstrap_sums(u, SECOND_MOMENTS, reps, seed), SECOND_MOMENTS)
    sizes = u.groupBy("experiment_id").agg(F.count_if(F.col("arm") == "test").alias("n_t"),
                                           F.count_if(F.col("arm") == "control").alias("n_c"),
                                           F.sum(F.when(F.col("arm") == "control", F.col("likes"))).alias("real_likes"),
                                           F.sum(F.when(F.col("arm") == "control", F.col("views"))).alias("real_views"))
    r = sums.join(F.broadcast(sizes), "experiment_id").join(F.broadcast(effects), "experiment_id")
    n_c, n_t = F.col("n_c"), F.col("n_t")
    g = F.try_divide("real_likes", "real_views")
    s_c = F.col("likes_c") - g * F.col("views_c")
    q_c = F.col("l2_c") - 2 * g * F.col("lv_c") + g * g * F.col("v2_c")
    s_t0 = F.col("likes_t") - g * F.col("views_t")
    q_t0 = F.col("l2_t") - 2 * g * F.col("lv_t") + g * g * F.col("v2_t")
    delta = F.col("effect") * F.try_divide("real_views", "n_c")
    s_t = s_t0 + n_t * delta
    q_t = q_t0 + 2 * delta * s_t0 + n_t * delta * delta
    w = _welch_from_sums(n_c, s_c, q_c, n_t, s_t, q_t)
    per = r.select("experiment_id", "n_c", "n_t", w["diff"].alias("diff"), w["t"].alias("t"), w["df"].alias("df"))
    per = per.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))
    return per.groupBy("experiment_id").agg(
        _rejected(alpha).alias("power"),
        F.avg("diff").alias("mean_effect"), F.stddev_pop("diff").alias("sd_effect"),
        F.avg("p_value").alias("mean_p"), F.first("n_c").alias("control_users"),
        F.first("n_t").alias("test_users"))
