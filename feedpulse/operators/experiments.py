"""Experiment units and two-arm statistics.

Units are one row per experiment, arm and user. Every test reduces the units
to per-arm sufficient statistics (counts, sums, variances, covariances) with
one aggregation, and only those summary rows reach the distribution functions.
Arm assignment explodes the small ``experiments`` settings table into
(experiment, arm, exp_group, date) rows, so attaching arms to events is an
equi-join on (exp_group, date) against a broadcast table bounded by the
experiments' run days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import age_band, gender_label, md5_bucket, null_safe_text, safe_ratio
from feedpulse.functions.stat_udfs import (chi2_upper, f_upper, norm_doubled_upper_p, norm_two_sided_p, t_quantile,
                                           t_test_power, t_two_sided_p)
from feedpulse.operators.quantiles import exact_median, exact_quantiles, value_counts

PROFILE_6 = ("gender", "age", "os", "source", "country", "city")
CONTROL, TEST = "control", "test"


# ---------------------------------------------------------------------------
# Units
# ---------------------------------------------------------------------------

def arm_days(experiments: DataFrame, start_col: str = "start_date", end_col: str = "end_date") -> DataFrame:
    """(experiment_id, arm, exp_group, date) for every day of each experiment's range."""
    arms = experiments.select("experiment_id", start_col, end_col, F.explode(F.array(
        F.struct(F.lit(CONTROL).alias("arm"), F.col("control_group").alias("exp_group")),
        F.struct(F.lit(TEST).alias("arm"), F.col("test_group").alias("exp_group")))).alias("a"))
    return arms.select("experiment_id", "a.arm", "a.exp_group",
                       F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias("date"))


def arm_rows(feed_ev: DataFrame, experiments: DataFrame) -> DataFrame:
    """Feed rows of each experiment's arms during its run."""
    days = arm_days(experiments)
    return feed_ev.join(F.broadcast(days), ["exp_group", "date"])


def experiment_units(feed_ev: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment, arm and user: likes, views, ctr (0 without views), posts,
    active days, latest profile (ties to the greatest values), and newness."""
    rows = arm_rows(feed_ev, experiments)
    latest = F.max(F.struct(F.col("time"), *[F.col(c) for c in PROFILE_6])).alias("p")
    units = rows.groupBy("experiment_id", "arm", "user_id").agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_distinct("post_id").alias("posts"), F.count_distinct("date").alias("days"), latest)
    firsts = feed_ev.groupBy("user_id").agg(F.min("date").alias("first_date"))
    starts = experiments.select("experiment_id", "start_date")
    out = units.join(F.broadcast(starts), "experiment_id").join(firsts, "user_id", "left")
    return out.select(
        "experiment_id", "arm", "user_id", "likes", "views", safe_ratio("likes", "views", 0.0).alias("ctr"),
        "posts", "days", *[F.col(f"p.{c}").alias(c) for c in PROFILE_6],
        (F.col("first_date") >= F.col("start_date")).alias("is_new"))


def experiment_user_days(feed_ev: DataFrame, experiments: DataFrame) -> DataFrame:
    rows = arm_rows(feed_ev, experiments)
    out = rows.groupBy("experiment_id", "date", "arm", "user_id").agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"))
    return out.withColumn("ctr", safe_ratio("likes", "views", 0.0))


def arm_daily_metrics(user_days: DataFrame) -> DataFrame:
    out = user_days.groupBy("experiment_id", "date", "arm").agg(
        F.count("*").alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    return out.select("experiment_id", "date", "arm", "users", "views", "likes",
                      safe_ratio("likes", "views").alias("ctr"), safe_ratio("views", "users").alias("views_per_user"),
                      safe_ratio("likes", "users").alias("likes_per_user"))


# ---------------------------------------------------------------------------
# Generic two-sample statistics over (keys..., arm, value)
# ---------------------------------------------------------------------------

def arm_summary(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Per keys: n, mean and sample variance of ``value`` in each arm."""
    c = F.col("arm") == CONTROL
    t = F.col("arm") == TEST
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(
        F.count_if(c & v.isNotNull()).alias("n_c"), F.avg(F.when(c, v)).alias("m_c"),
        F.var_samp(F.when(c, v)).alias("v_c"),
        F.count_if(t & v.isNotNull()).alias("n_t"), F.avg(F.when(t, v)).alias("m_t"),
        F.var_samp(F.when(t, v)).alias("v_t"))


def welch_columns(enough: Column | None = None) -> dict[str, Column]:
    """Welch t statistic, df and two-sided p from arm_summary columns."""
    ok = (F.col("n_c") >= 2) & (F.col("n_t") >= 2) if enough is None else enough
    a = F.col("v_t") / F.col("n_t")
    b = F.col("v_c") / F.col("n_c")
    se = F.sqrt(a + b)
    t = F.when(ok & (se > 0), (F.col("m_t") - F.col("m_c")) / se)
    df = F.when(ok & (se > 0), F.pow(a + b, 2) / (F.pow(a, 2) / (F.col("n_t") - 1) + F.pow(b, 2) / (F.col("n_c") - 1)))
    return {"diff": F.when(ok, F.col("m_t") - F.col("m_c")), "se": F.when(ok, se), "t": t, "df": df}


def student_columns() -> dict[str, Column]:
    ok = (F.col("n_c") >= 2) & (F.col("n_t") >= 2)
    dof = F.col("n_t") + F.col("n_c") - 2
    sp2 = ((F.col("n_t") - 1) * F.col("v_t") + (F.col("n_c") - 1) * F.col("v_c")) / dof
    se = F.sqrt(sp2 * (1.0 / F.col("n_t") + 1.0 / F.col("n_c")))
    t = F.when(ok & (se > 0), (F.col("m_t") - F.col("m_c")) / se)
    return {"diff": F.when(ok, F.col("m_t") - F.col("m_c")), "se": F.when(ok, se), "t": t,
            "df": F.when(ok & (se > 0), dof.cast("double"))}


def welch_test(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    s = arm_summary(df, keys, value)
    cols = welch_columns()
    s = s.select(*keys, "n_c", "n_t", "m_c", "m_t", "v_c", "v_t", *[v.alias(k) for k, v in cols.items()])
    return s.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))


def levene_p(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Levene's test with deviations from each arm's median (Brown-Forsythe).

    W = (N - 2) * sum_a n_a (zbar_a - zbar)^2 / sum_a (n_a - 1) var_a(z), with
    p the upper tail of F(1, N - 2). NULL when an arm has fewer than two values
    or the denominator is 0.
    """
    # One median per (keys, arm): a small table, broadcast back to the values.
    meds = exact_median(df, [*keys, "arm"], value, "_med")
    z = df.join(F.broadcast(meds), [*keys, "arm"]).select(*keys, "arm", F.abs(F.col(value) - F.col("_med")).alias("_z"))
    s = arm_summary(z, keys, "_z")
    n = F.col("n_c") + F.col("n_t")
    grand = (F.col("n_c") * F.col("m_c") + F.col("n_t") * F.col("m_t")) / n
    num = F.col("n_c") * F.pow(F.col("m_c") - grand, 2) + F.col("n_t") * F.pow(F.col("m_t") - grand, 2)
    den = (F.col("n_c") - 1) * F.col("v_c") + (F.col("n_t") - 1) * F.col("v_t")
    ok = (F.col("n_c") >= 2) & (F.col("n_t") >= 2) & (den > 0)
    out = s.select(*keys, F.when(ok, (n - 2) * num / den).alias("statistic"), (n - 2).cast("double").alias("_d2"))
    return out.withColumn("p_value", f_upper(F.col("statistic"), F.lit(1.0), F.col("_d2"))).drop("_d2")


def mann_whitney_test(df: DataFrame, keys: list[str], value: str = "value", buckets: int = 64) -> DataFrame:
    """Rank-sum test of test against control with midranks.

    Ranks come from counts per distinct value. To keep every task bounded, the
    values of each key are cut into ``buckets`` ranges at approximate quantiles;
    a value's rank offset is the count of all lower buckets (a small window
    over bucket totals) plus the running count inside its own bucket.
    """
    counts = df.groupBy(*keys, F.col(value).alias("v")).agg(
        F.count_if(F.col("arm") == CONTROL).alias("c"), F.count_if(F.col("arm") == TEST).alias("t"))
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*keys).agg(F.percentile_approx(value, probs, 10000).alias("_edges"))
    counts = counts.join(F.broadcast(edges), keys)
    counts = counts.withColumn("_b", F.expr("size(filter(_edges, e -> e < v))")).drop("_edges")
    counts = counts.withColumn("_n", F.col("c") + F.col("t"))
    totals = counts.groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_bn").over(wb), F.lit(0)))
    counts = counts.join(F.broadcast(totals.select(*keys, "_b", "_off")), [*keys, "_b"])
    wv = Window.partitionBy(*keys, "_b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_off") + F.coalesce(F.sum("_n").over(wv), F.lit(0))
    ranked = counts.withColumn("_mid", before + (F.col("_n") + 1) / 2.0)
    s = ranked.groupBy(*keys).agg(
        F.sum(F.col("t") * F.col("_mid")).alias("r_t"), F.sum("t").alias("n_t"), F.sum("c").alias("n_c"),
        F.sum(F.pow(F.col("_n").cast("double"), 3) - F.col("_n")).alias("ties"))
    n = F.col("n_t") + F.col("n_c")
    u = F.col("r_t") - F.col("n_t") * (F.col("n_t") + 1) / 2.0
    var = F.col("n_t") * F.col("n_c") / 12.0 * ((n + 1) - F.col("ties") / (n * (n - 1)))
    ok = (F.col("n_t") > 0) & (F.col("n_c") > 0) & (var > 0)
    sigma = F.sqrt(var)
    z = (F.abs(u - F.col("n_t") * F.col("n_c") / 2.0) - 0.5) / sigma
    cles = u / (F.col("n_t") * F.col("n_c"))
    out = s.select(*keys, F.when(ok, u).alias("u"), F.when(ok, z).alias("z"),
                   F.when(ok, cles).alias("cles"), F.when(ok, 2 * cles - 1).alias("rank_biserial"),
                   "n_t", "n_c")
    return out.withColumn("p_value", norm_doubled_upper_p(F.col("z")))


# ---------------------------------------------------------------------------
# Unit-level transforms
# ---------------------------------------------------------------------------

def pooled_ctr(units: DataFrame, keys: list[str]) -> DataFrame:
    return units.groupBy(*keys).agg(safe_ratio(F.sum("likes"), F.sum("views")).alias("g"))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """(likes + alpha * g) / (views + alpha) with g the pooled CTR of the unit's own arm."""
    g = pooled_ctr(units, ["experiment_id", "arm"])
    out = units.join(F.broadcast(g), ["experiment_id", "arm"])
    return out.withColumn("smoothed_ctr", (F.col("likes") + alpha * F.col("g")) / (F.col("views") + alpha)).drop("g")


def linearize(units: DataFrame, keys: list[str] = ("experiment_id",)) -> DataFrame:
    """likes - g * views with g the pooled CTR of the control arm."""
    keys = list(keys)
    g = pooled_ctr(units.where(F.col("arm") == CONTROL), keys)
    out = units.join(F.broadcast(g), keys, "left")
    return out.withColumn("linearized", F.col("likes") - F.col("g") * F.col("views")).drop("g")


# ---------------------------------------------------------------------------
# Checks and tests
# ---------------------------------------------------------------------------

def every_experiment(result: DataFrame, experiments: DataFrame, zeros: tuple[str, ...] = (), **labels: tuple) -> DataFrame:
    """``result`` with rows for experiments without any user too.

    ``labels`` names further key columns and their values. Where a row was missing,
    the counts in ``zeros`` are 0 and other figures NULL.
    """
    grid = experiments.select("experiment_id").distinct()
    for name, values in labels.items():
        grid = grid.withColumn(name, F.explode(F.array(*map(F.lit, values))))
    filled = grid.join(result, ["experiment_id", *labels], "left")
    return filled.select(*[F.coalesce(c, F.lit(0)).alias(c) if c in zeros else F.col(c) for c in result.columns])


def check_split(units: DataFrame, alpha: float = 0.05) -> DataFrame:
    per_user = units.groupBy("experiment_id", "user_id").agg(F.count("*").alias("arms"))
    both = per_user.groupBy("experiment_id").agg(F.count_if(F.col("arms") > 1).alias("users_in_both"))
    sizes = units.groupBy("experiment_id").agg(
        F.count_if(F.col("arm") == CONTROL).alias("control_users"), F.count_if(F.col("arm") == TEST).alias("test_users"))
    s = sizes.join(both, "experiment_id")
    c, t = F.col("control_users").cast("double"), F.col("test_users").cast("double")
    m = (c + t) / 2
    chi = F.when(m > 0, (F.pow(c - m, 2) + F.pow(t - m, 2)) / m)
    imbalance = safe_ratio(F.abs(c - t), c + t)
    s = s.select("experiment_id", "control_users", "test_users", "users_in_both", chi.alias("chi_square"),
                 imbalance.alias("imbalance"))
    s = s.withColumn("chi_p", chi2_upper(F.col("chi_square"), F.lit(1.0)))
    s = s.withColumn("imbalanced", F.col("imbalance") > 0.05)
    s = s.withColumn("split_ok", (F.col("chi_p") >= alpha) & (F.col("users_in_both") == 0) & ~F.col("imbalanced"))
    return s.select("experiment_id", "control_users", "test_users", "users_in_both", "chi_square", "chi_p",
                    "imbalance", "imbalanced", "split_ok")


def covariate_balance(units: DataFrame, top_cities: int = 10) -> DataFrame:
    labelled = units.select(
        "experiment_id", "arm", gender_label("gender").alias("gender"), age_band("age").alias("age_group"),
        null_safe_text("os").alias("os"), null_safe_text("source").alias("source"),
        null_safe_text("country").alias("country"), null_safe_text("city").alias("city"))
    city_counts = labelled.groupBy("experiment_id", "city").agg(F.count("*").alias("n"))
    # One row per distinct city of an experiment: the ranking window is bounded by the cities.
    rank = F.row_number().over(Window.partitionBy("experiment_id").orderBy(F.col("n").desc(), F.col("city")))
    top = city_counts.withColumn("_r", rank).where(F.col("_r") <= top_cities).select(
        F.col("experiment_id").alias("_te"), F.col("city").alias("_top_city"))
    long = labelled.select("experiment_id", "arm", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
        for d in ("gender", "age_group", "os", "source", "country", "city")])).alias("kv")).select(
        "experiment_id", "arm", "kv.dimension", "kv.value")
    # At most ten cities per experiment, so the broadcast side is bounded.
    long = long.join(F.broadcast(top), (F.col("experiment_id") == F.col("_te")) & (F.col("value") == F.col("_top_city"))
                     & (F.col("dimension") == "city"), "left").drop("_te")
    long = long.where((F.col("dimension") != "city") | F.col("_top_city").isNotNull()).drop("_top_city")
    cells = long.groupBy("experiment_id", "dimension", "value", "arm").agg(F.count("*").alias("users"))
    arm_n = units.groupBy("experiment_id", "arm").agg(F.count("*").alias("_arm_units"))
    out = cells.join(F.broadcast(arm_n), ["experiment_id", "arm"])
    return out.select("experiment_id", "dimension", "value", "arm", "users",
                      safe_ratio("users", "_arm_units").alias("share"))


def ctr_histogram(units: DataFrame, bins: int = 50, value: str = "ctr") -> DataFrame:
    rng = units.groupBy("experiment_id").agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    x = units.join(F.broadcast(rng), "experiment_id")
    k = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins)))
    cells = x.groupBy("experiment_id", "arm", k.alias("bin"), "lo", "w").agg(F.count("*").alias("users"))
    arm_n = F.sum("users").over(Window.partitionBy("experiment_id", "arm"))
    return cells.select(
        "experiment_id", "arm", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"), "users",
        (F.col("users") / arm_n).alias("share"))


def quantile_segments(units: DataFrame) -> DataFrame:
    keys = ["experiment_id", "arm"]
    probs = [1.0 / 3.0, 2.0 / 3.0]

    def edges_of(col: str, name: str) -> DataFrame:
        q = exact_quantiles(value_counts(units, keys, col), keys, probs)
        return q.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("p", "q"))).alias("_pq")).select(
            *keys, F.transform("_pq", lambda e: e["q"]).alias(name))

    edges = edges_of("views", "ve").join(edges_of("likes", "le"), keys)
    x = units.join(F.broadcast(edges), keys)

    def seg(col: str, e: str) -> Column:
        return (F.when(F.col(col) <= F.col(e)[0], "low").when(F.col(col) <= F.col(e)[1], "medium")
                .otherwise("high"))

    return x.groupBy("experiment_id", "arm", seg("views", "ve").alias("views_segment"),
                     seg("likes", "le").alias("likes_segment")).agg(F.count("*").alias("users"))


def arm_moments(units: DataFrame, metrics=("likes", "views", "ctr")) -> DataFrame:
    long = units.select("experiment_id", "arm", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("kv")
    ).select("experiment_id", "arm", "kv.metric", "kv.v")
    return long.groupBy("experiment_id", "arm", "metric").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.var_samp("v").alias("var"),
        F.stddev_samp("v").alias("std"))


def _long_values(units: DataFrame, names: list[str]) -> DataFrame:
    return units.select("experiment_id", "arm", F.explode(F.array(*[
        F.struct(F.lit(n).alias("value_name"), F.col(n).cast("double").alias("value")) for n in names])).alias("kv")
    ).select("experiment_id", "arm", "kv.value_name", "kv.value")


def levene_by_value(units: DataFrame, names: list[str]) -> DataFrame:
    return levene_p(_long_values(units, names), ["experiment_id", "value_name"])


def t_tests(units: DataFrame, names: list[str]) -> DataFrame:
    """Welch tests with 95% interval, Cohen's d (pooled SD) and achieved power."""
    keys = ["experiment_id", "value_name"]
    s = arm_summary(_long_values(units, names), keys)
    w = welch_columns()
    s = s.select(*keys, "n_c", "n_t", "v_c", "v_t", *[v.alias(k) for k, v in w.items()])
    dof = F.col("n_t") + F.col("n_c") - 2
    pooled_sd = F.sqrt(((F.col("n_t") - 1) * F.col("v_t") + (F.col("n_c") - 1) * F.col("v_c")) / dof)
    s = s.withColumn("cohen_d", F.when(pooled_sd > 0, F.col("diff") / pooled_sd))
    s = s.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))
    s = s.withColumn("_q", t_quantile(F.lit(0.975), F.col("df")))
    s = s.withColumn("ci_low", F.col("diff") - F.col("_q") * F.col("se")).withColumn(
        "ci_high", F.col("diff") + F.col("_q") * F.col("se"))
    nc = F.col("cohen_d") * F.sqrt(F.col("n_t") * F.col("n_c") / (F.col("n_t") + F.col("n_c")))
    s = s.withColumn("power", t_test_power(t_quantile(F.lit(0.975), dof), dof, nc))
    return s.select(*keys, "diff", "t", "df", "p_value", "ci_low", "ci_high", "cohen_d", "power")


def delta_method(units: DataFrame) -> DataFrame:
    def arm(name: str, a: str):
        c = F.col("arm") == a
        x, y = F.when(c, F.col("likes").cast("double")), F.when(c, F.col("views").cast("double"))
        return [F.count_if(c).alias(f"n_{name}"), F.avg(x).alias(f"mx_{name}"), F.avg(y).alias(f"my_{name}"),
                F.var_samp(x).alias(f"vx_{name}"), F.var_samp(y).alias(f"vy_{name}"),
                F.covar_samp(x, y).alias(f"cov_{name}")]

    s = units.groupBy("experiment_id").agg(*arm("c", CONTROL), *arm("t", TEST))

    def variance(name: str) -> Column:
        mx, my = F.col(f"mx_{name}"), F.col(f"my_{name}")
        v = (F.col(f"vx_{name}") / F.pow(my, 2) - 2 * mx * F.col(f"cov_{name}") / F.pow(my, 3)
             + F.pow(mx, 2) * F.col(f"vy_{name}") / F.pow(my, 4)) / F.col(f"n_{name}")
        return F.when((F.col(f"n_{name}") >= 2) & (my > 0), v)

    ok = (F.col("n_c") >= 2) & (F.col("n_t") >= 2) & (F.col("my_c") > 0) & (F.col("my_t") > 0)
    out = s.select(
        "experiment_id", F.when(ok, F.col("mx_c") / F.col("my_c")).alias("control_ctr"),
        F.when(ok, F.col("mx_t") / F.col("my_t")).alias("test_ctr"),
        F.when(ok, variance("c")).alias("control_variance"), F.when(ok, variance("t")).alias("test_variance"))
    out = out.withColumn("diff", F.col("test_ctr") - F.col("control_ctr"))
    total = F.col("control_variance") + F.col("test_variance")
    out = out.withColumn("z", F.when(total > 0, F.col("diff") / F.sqrt(total)))
    out = out.withColumn("p_value", norm_two_sided_p(F.col("z")))
    return out.select("experiment_id", "control_ctr", "test_ctr", "diff", "control_variance", "test_variance",
                      "z", "p_value")


def bucket_ctr(units: DataFrame, experiments: DataFrame, n: int = 50) -> DataFrame:
    """Pooled CTR per experiment, arm and hash bucket of users (buckets with views).

    At most experiments x arms x n rows, whatever the number of users.
    """
    salts = experiments.select("experiment_id", "salt")
    x = units.join(F.broadcast(salts), "experiment_id")
    x = x.withColumn("bucket", md5_bucket(F.concat_ws("-", F.col("user_id").cast("string"), F.col("salt")), n))
    b = x.groupBy("experiment_id", "arm", "bucket").agg(F.sum("likes").alias("l"), F.sum("views").alias("v"))
    return b.where(F.col("v") > 0).select("experiment_id", "arm", (F.col("l") / F.col("v")).alias("value"))


def bucket_test(units: DataFrame, experiments: DataFrame, n: int = 50) -> DataFrame:
    return bucket_tests(bucket_ctr(units, experiments, n))


def bucket_tests(b: DataFrame) -> DataFrame:
    """Welch, Mann-Whitney and Levene tests on a :func:`bucket_ctr` table."""
    keys = ["experiment_id"]
    w = welch_test(b, keys).select("experiment_id", F.col("n_c").alias("control_buckets"),
                                   F.col("n_t").alias("test_buckets"), F.col("m_c").alias("control_mean"),
                                   F.col("m_t").alias("test_mean"), F.col("t").alias("welch_t"),
                                   F.col("p_value").alias("welch_p"))
    mw = mann_whitney_test(b, keys).select("experiment_id", F.col("p_value").alias("mw_p"))
    lv = levene_p(b, keys).select("experiment_id", F.col("p_value").alias("levene_p"))
    return w.join(mw, keys, "left").join(lv, keys, "left").select(
        "experiment_id", F.col("control_buckets").cast("bigint"), F.col("test_buckets").cast("bigint"),
        "control_mean", "test_mean", "welch_t", "welch_p", "mw_p", "levene_p")


def cumulative_pvalues(user_days: DataFrame, experiments: DataFrame) -> DataFrame:
    """Each user-day contributes to every cutoff from its date to the end date
    (at most the run length), then units are re-totalled per cutoff."""
    ends = experiments.select("experiment_id", "end_date")
    x = user_days.join(F.broadcast(ends), "experiment_id").select(
        "experiment_id", "arm", "user_id", "likes", "views",
        F.explode(F.sequence(F.col("date"), F.col("end_date"))).alias("cutoff"))
    units = x.groupBy("experiment_id", "cutoff", "arm", "user_id").agg(
        F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    keys = ["experiment_id", "cutoff"]
    lin = linearize(units, keys)
    pooled = units.groupBy(*keys).agg(
        F.count_if(F.col("arm") == CONTROL).alias("_users_c"), F.count_if(F.col("arm") == TEST).alias("_users_t"),
        safe_ratio(F.sum(F.when(F.col("arm") == TEST, F.col("likes"))),
                   F.sum(F.when(F.col("arm") == TEST, F.col("views")))).alias("_tc"),
        safe_ratio(F.sum(F.when(F.col("arm") == CONTROL, F.col("likes"))),
                   F.sum(F.when(F.col("arm") == CONTROL, F.col("views")))).alias("_cc"))
    w = welch_test(lin, keys, "linearized")
    days = experiments.select("experiment_id", F.explode(F.sequence("start_date", "end_date")).alias("cutoff"))
    out = days.join(pooled.join(w, keys, "left"), keys, "left")
    return out.select("experiment_id", F.col("cutoff").alias("date"),
                      F.coalesce("_users_c", F.lit(0)).alias("control_users"),
                      F.coalesce("_users_t", F.lit(0)).alias("test_users"), (F.col("_tc") - F.col("_cc")).alias("ctr_diff"),
                      "p_value")


def post_stratify(units: DataFrame, population: DataFrame, stratum: str = "os") -> DataFrame:
    """Stratified mean ctr per arm with weights from the population's stratum shares."""
    pop = population.groupBy(F.col(stratum).alias("_s")).agg(F.count("*").alias("_n"))
    # One row per stratum value: windows over the strata are bounded by them.
    everyone = Window.partitionBy()
    shares = pop.select("_s", (F.col("_n") / F.sum("_n").over(everyone)).alias("share"))
    shares = shares.withColumn("_needed", F.count_if(F.col("share") > 0).over(everyone))
    means = units.groupBy("experiment_id", "arm", F.col(stratum).alias("_s")).agg(F.avg("ctr").alias("_m"))
    shares = shares.withColumnRenamed("_s", "_ps")
    j = means.join(F.broadcast(shares), F.col("_s").eqNullSafe(F.col("_ps")))
    strat = j.groupBy("experiment_id", "arm").agg(
        F.sum(F.col("share") * F.col("_m")).alias("strat"),
        F.count_if(F.col("share") > 0).alias("_have"), F.max("_needed").alias("_needed"))
    strat = strat.withColumn("strat", F.when(F.col("_have") == F.col("_needed"), F.col("strat")))
    raw = units.groupBy("experiment_id", "arm").agg(F.avg("ctr").alias("raw"))
    both = raw.join(strat, ["experiment_id", "arm"], "left")
    out = both.groupBy("experiment_id").agg(
        F.max(F.when(F.col("arm") == CONTROL, F.col("raw"))).alias("raw_control"),
        F.max(F.when(F.col("arm") == TEST, F.col("raw"))).alias("raw_test"),
        F.max(F.when(F.col("arm") == CONTROL, F.col("strat"))).alias("strat_control"),
        F.max(F.when(F.col("arm") == TEST, F.col("strat"))).alias("strat_test"))
    return out.select("experiment_id", "raw_control", "raw_test", (F.col("raw_test") - F.col("raw_control")).alias("raw_diff"),
                      "strat_control", "strat_test", (F.col("strat_test") - F.col("strat_control")).alias("strat_diff"))


def pre_period_covariate(units: DataFrame, feed_ev: DataFrame, experiments: DataFrame) -> DataFrame:
    """Pre-period CTR per unit; without history, the CTR of pre-period rows with
    the same six profile values, else the mean of all such segment CTRs."""
    pre_days = experiments.select("experiment_id", F.explode(F.sequence("pre_start", "pre_end")).alias("date"))
    pre = feed_ev.join(F.broadcast(pre_days), "date")
    like, view = F.col("action") == "like", F.col("action") == "view"
    per_user = pre.groupBy("experiment_id", "user_id").agg(F.count_if(like).alias("pl"), F.count_if(view).alias("pv"))
    seg = pre.groupBy("experiment_id", *PROFILE_6).agg(F.count_if(like).alias("sl"), F.count_if(view).alias("sv"))
    seg = seg.where(F.col("sv") > 0).withColumn("seg_ctr", F.col("sl") / F.col("sv"))
    fallback = seg.groupBy("experiment_id").agg(F.avg("seg_ctr").alias("fallback"))
    u = units.select("experiment_id", "arm", "user_id", *PROFILE_6).join(per_user, ["experiment_id", "user_id"], "left")
    s = seg.select(F.col("experiment_id").alias("_e"), *[F.col(c).alias(f"_{c}") for c in PROFILE_6], "seg_ctr")
    cond = u.experiment_id == s._e
    for c in PROFILE_6:
        cond = cond & u[c].eqNullSafe(s[f"_{c}"])
    u = u.join(s, cond, "left").join(F.broadcast(fallback), "experiment_id", "left")
    has = F.coalesce(F.col("pv") > 0, F.lit(False))
    hist = F.when(has, F.col("pl") / F.col("pv")).otherwise(F.coalesce(F.col("seg_ctr"), F.col("fallback")))
    return u.select("experiment_id", "arm", "user_id", hist.alias("hist_ctr"), has.alias("has_history"))


def cuped_pairs(units: DataFrame, covariate: DataFrame) -> DataFrame:
    """Per unit: outcome CTR ``y`` beside pre-period CTR ``x``."""
    return units.select("experiment_id", "arm", "user_id", F.col("ctr").alias("y")).join(
        covariate.select("experiment_id", "arm", "user_id", F.col("hist_ctr").alias("x")),
        ["experiment_id", "arm", "user_id"])


def cuped(units: DataFrame, covariate: DataFrame, mode: str = "pooled") -> DataFrame:
    return cuped_from_pairs(cuped_pairs(units, covariate), mode)


def cuped_from_pairs(x: DataFrame, mode: str = "pooled") -> DataFrame:
    """Theta, adjusted outcome and Welch test from a :func:`cuped_pairs` table."""
    if mode == "pooled":
        stats = x.groupBy("experiment_id").agg(F.covar_samp("x", "y").alias("_cov"), F.var_samp("x").alias("_vx"),
                                               F.avg("x").alias("_mx"))
        stats = stats.withColumn("theta", F.when(F.col("_vx") > 0, F.col("_cov") / F.col("_vx")).otherwise(0.0))
        adj = x.join(F.broadcast(stats), "experiment_id").withColumn(
            "y_adj", F.col("y") - F.col("theta") * (F.col("x") - F.col("_mx")))
    elif mode == "per_arm":
        stats = x.groupBy("experiment_id", "arm").agg(F.covar_samp("x", "y").alias("_cov"), F.var_pop("x").alias("_vx"))
        stats = stats.withColumn("_ta", F.when(F.col("_vx") > 0, F.col("_cov") / F.col("_vx")).otherwise(0.0))
        adj = x.join(F.broadcast(stats), ["experiment_id", "arm"]).withColumn(
            "y_adj", F.col("y") - F.col("_ta") * F.col("x")).withColumn("theta", F.lit(None).cast("double"))
    else:
        raise ValueError(f"mode must be 'pooled' or 'per_arm', not {mode!r}")
    overall = adj.groupBy("experiment_id").agg(
        F.corr("x", "y").alias("corr"), F.var_samp("y").alias("_vy"), F.var_samp("y_adj").alias("_vadj"),
        F.first("theta").alias("theta"))
    raw = arm_summary(adj, ["experiment_id"], "y").select("experiment_id", (F.col("m_t") - F.col("m_c")).alias("raw_diff"))
    w = welch_test(adj, ["experiment_id"], "y_adj").select(
        "experiment_id", F.col("diff").alias("adj_diff"), F.col("t").alias("welch_t"), "p_value")
    out = overall.join(raw, "experiment_id").join(w, "experiment_id")
    return out.select("experiment_id", "theta", "corr", "raw_diff", "adj_diff",
                      F.when(F.col("_vy") > 0, 1 - F.col("_vadj") / F.col("_vy")).alias("variance_reduction"),
                      "welch_t", "p_value")


def experiment_readout(units: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Linearized likes; Levene picks Student (p >= 0.05) or Welch; decide at alpha."""
    lin = linearize(units)
    keys = ["experiment_id"]
    s = arm_summary(lin, keys, "linearized")
    lv = levene_p(lin, keys, "linearized").select("experiment_id", F.col("p_value").alias("levene_p"))
    pooled = units.groupBy("experiment_id").agg(
        F.count_if(F.col("arm") == CONTROL).alias("_users_c"), F.count_if(F.col("arm") == TEST).alias("_users_t"),
        safe_ratio(F.sum(F.when(F.col("arm") == CONTROL, F.col("likes"))),
                   F.sum(F.when(F.col("arm") == CONTROL, F.col("views")))).alias("control_ctr"),
        safe_ratio(F.sum(F.when(F.col("arm") == TEST, F.col("likes"))),
                   F.sum(F.when(F.col("arm") == TEST, F.col("views")))).alias("test_ctr"))
    x = pooled.join(s, keys, "left").join(lv, keys, "left")
    student, welch = student_columns(), welch_columns()
    use_student = F.col("levene_p") >= 0.05
    ok = (F.col("n_c") >= 2) & (F.col("n_t") >= 2)
    x = x.select(
        "experiment_id", F.col("_users_c").alias("control_users"), F.col("_users_t").alias("test_users"), "control_ctr",
        "test_ctr", (F.col("test_ctr") - F.col("control_ctr")).alias("ctr_diff"), "levene_p",
        F.when(ok, F.when(use_student, "student").otherwise("welch")).alias("test_used"),
        F.when(use_student, student["t"]).otherwise(welch["t"]).alias("t"),
        F.when(use_student, student["df"]).otherwise(welch["df"]).alias("df"))
    x = x.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))
    return x.withColumn("significant", F.col("p_value") < alpha)


def mann_whitney(units: DataFrame, value: str = "ctr") -> DataFrame:
    df = units.select("experiment_id", "arm", F.col(value).cast("double").alias("value"))
    return mann_whitney_test(df, ["experiment_id"]).select(
        "experiment_id", "u", "z", "p_value", "cles", "rank_biserial")


def assign_bucket(users: DataFrame, salt: str, n: int) -> DataFrame:
    text = F.concat(F.col("user_id").cast("string"), F.lit(f"-{salt}"))
    return users.select("user_id", md5_bucket(text, n).alias("bucket"))
