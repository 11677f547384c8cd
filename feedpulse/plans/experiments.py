"""Experiment jobs: units, split checks, covariate balance and two-arm tests.

Every job reads the ``experiments`` settings table and the feed log under
``root`` and evaluates all configured experiments in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import experiments as ex
from feedpulse.operators import warehouse as wh
from feedpulse.plans.defaults import AS_OF, LOG_START
from feedpulse.plans.warehouse import DIM_USERS_SQL
from feedpulse.session import apply_job_conf, run_dir
from feedpulse.sources import Tables
from feedpulse.sources.logs import feed_events, sent_messages
from feedpulse.sources.sinks import write_and_read


def _units(t: Tables) -> DataFrame:
    return ex.experiment_units(feed_events(t.feed, LOG_START, None), t.experiments)


def experiment_units(spark: SparkSession, root: str) -> DataFrame:
    """One row per experiment, arm and user over the run week."""
    apply_job_conf(spark)
    return _units(Tables(spark, root))


def experiment_user_days(spark: SparkSession, root: str) -> DataFrame:
    """Units broken down by date."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    return ex.experiment_user_days(feed_events(t.feed, LOG_START, None), t.experiments)


def arm_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, date and arm: users, views, likes, CTR and per-user rates."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    return ex.arm_daily_metrics(ex.experiment_user_days(feed_events(t.feed, LOG_START, None), t.experiments))


def assign_bucket(spark: SparkSession, root: str, experiment_id: int = 1) -> DataFrame:
    """Hash bucket of every feed user under one experiment's salt and bucket count."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    setting = t.experiments.where(F.col("experiment_id") == experiment_id).select("salt", "n_buckets").first()
    if setting is None:
        raise ValueError(f"no experiment {experiment_id}")
    users = t.feed.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return ex.assign_bucket(users, setting.salt, int(setting.n_buckets))


def check_split(spark: SparkSession, root: str) -> DataFrame:
    """Users in both arms, chi-square against equal sizes, relative imbalance."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    return ex.every_experiment(ex.check_split(_units(t)), t.experiments, ("control_users", "test_users", "users_in_both"))


def covariate_balance(spark: SparkSession, root: str) -> DataFrame:
    """Share of each profile category within each arm."""
    apply_job_conf(spark)
    return ex.covariate_balance(_units(Tables(spark, root)))


def ctr_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Histogram of unit CTR on 50 bins shared by both arms."""
    apply_job_conf(spark)
    return ex.ctr_histogram(_units(Tables(spark, root)), bins)


def quantile_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tab of low/medium/high views and likes within each arm."""
    apply_job_conf(spark)
    return ex.quantile_segments(_units(Tables(spark, root)))


def smoothed_ctr(spark: SparkSession, root: str, alpha: float = 5.0) -> DataFrame:
    """Unit CTR smoothed toward its arm's pooled CTR."""
    apply_job_conf(spark)
    return ex.smoothed_ctr(_units(Tables(spark, root)), alpha).select(
        "experiment_id", "arm", "user_id", "smoothed_ctr")


def arm_moments(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, variance and SD of likes, views and CTR per arm."""
    apply_job_conf(spark)
    return ex.arm_moments(_units(Tables(spark, root)))


def levene_test(spark: SparkSession, root: str) -> DataFrame:
    """Median-centred Levene test on CTR, smoothed CTR and linearized likes."""
    apply_job_conf(spark)
    t, values = Tables(spark, root), ("ctr", "smoothed_ctr", "linearized")
    tests = ex.levene_by_value(ex.linearize(ex.smoothed_ctr(_units(t))), [*values])
    return ex.every_experiment(tests, t.experiments, value_name=values).select("experiment_id", "value_name", "statistic", "p_value")


def t_test(spark: SparkSession, root: str) -> DataFrame:
    """Welch tests of CTR and smoothed CTR with interval, effect size and power."""
    apply_job_conf(spark)
    t, values = Tables(spark, root), ("ctr", "smoothed_ctr")
    return ex.every_experiment(ex.t_tests(ex.smoothed_ctr(_units(t)), [*values]), t.experiments, value_name=values)


def mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    """Rank test of unit CTR with midranks and rank effect sizes."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    return ex.every_experiment(ex.mann_whitney(_units(t)), t.experiments)


def delta_method(spark: SparkSession, root: str) -> DataFrame:
    """Z-test of the pooled CTR difference with delta-method variances."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    return ex.every_experiment(ex.delta_method(_units(t)), t.experiments)


def bucket_test(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Arms compared on the pooled CTR of hash buckets of users.

    The bucket table is written once to the shared folder, so the three tests
    read a few hundred rows instead of each re-aggregating the feed log.
    """
    apply_job_conf(spark)
    t = Tables(spark, root)
    buckets = write_and_read(ex.bucket_ctr(_units(t), t.experiments, n), run_dir(spark, "bucket_ctr"))
    return ex.every_experiment(ex.bucket_tests(buckets), t.experiments, ("control_buckets", "test_buckets"))


def cumulative_pvalues(spark: SparkSession, root: str) -> DataFrame:
    """Day by day, the linearized-likes Welch p-value on all data so far."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    days = ex.experiment_user_days(feed_events(t.feed, LOG_START, None), t.experiments)
    return ex.cumulative_pvalues(days, t.experiments)


def post_stratify(spark: SparkSession, root: str, stratum: str = "os") -> DataFrame:
    """Post-stratified mean CTR per arm with population stratum shares."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    feed_ev = feed_events(t.feed, LOG_START, AS_OF)
    population = wh.dim_users(feed_ev, sent_messages(t.messages, LOG_START, AS_OF), AS_OF)
    return ex.post_stratify(_units(t), population, stratum)


def _covariate(t: Tables) -> DataFrame:
    return ex.pre_period_covariate(_units(t), feed_events(t.feed, LOG_START, None), t.experiments)


def pre_period_covariate(spark: SparkSession, root: str) -> DataFrame:
    """Pre-period CTR per unit, filled from similar users when missing."""
    apply_job_conf(spark)
    return _covariate(Tables(spark, root))


def cuped(spark: SparkSession, root: str, mode: str = "pooled") -> DataFrame:
    """CUPED-adjusted CTR comparison with pre-period CTR as covariate.

    The per-unit (outcome, covariate) pairs are written once to the shared
    folder; theta, the adjusted outcome and the tests all read that table
    instead of each re-aggregating the feed log.
    """
    apply_job_conf(spark)
    t = Tables(spark, root)
    pairs = write_and_read(ex.cuped_pairs(_units(t), _covariate(t)), run_dir(spark, "cuped_pairs"))
    return ex.every_experiment(ex.cuped_from_pairs(pairs, mode), t.experiments)


def experiment_readout(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: arm sizes, pooled CTRs and the linearized-likes decision."""
    apply_job_conf(spark)
    t = Tables(spark, root)
    return ex.every_experiment(ex.experiment_readout(_units(t)), t.experiments, ("control_users", "test_users"))


# Reference SQL (DuckDB) for the deterministic experiment tables.
_ARM_ROWS = """
SELECT e.experiment_id, a.arm, f.user_id, f.post_id, f.action, f.time, CAST(f.time AS DATE) AS date,
       f.gender, f.age, f.os, f.source, f.country, f.city, e.start_date
FROM feed_actions f
JOIN experiments e ON CAST(f.time AS DATE) BETWEEN e.start_date AND e.end_date
JOIN (SELECT experiment_id, 'control' AS arm, control_group AS g FROM experiments
      UNION ALL SELECT experiment_id, 'test', test_group FROM experiments) a
  ON a.experiment_id = e.experiment_id AND a.g = f.exp_group
WHERE f.action IN ('view', 'like') AND f.time IS NOT NULL
"""

EXPERIMENT_UNITS_SQL = f"""
WITH r AS ({_ARM_ROWS}),
firsts AS (SELECT user_id, MIN(CAST(time AS DATE)) AS first_date FROM feed_actions
           WHERE action IN ('view', 'like') AND time >= TIMESTAMP '2026-01-05' GROUP BY user_id),
latest AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY experiment_id, arm, user_id
             ORDER BY time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST,
             source DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST) AS rn FROM r) WHERE rn = 1)
SELECT u.experiment_id, u.arm, u.user_id, u.likes, u.views, u.ctr, u.posts, u.days,
       l.gender, l.age, l.os, l.source, l.country, l.city, f.first_date >= l.start_date AS is_new
FROM (SELECT experiment_id, arm, user_id, CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
             CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
             CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN 0.0
                  ELSE COUNT(*) FILTER (WHERE action = 'like') / COUNT(*) FILTER (WHERE action = 'view') END AS ctr,
             CAST(COUNT(DISTINCT post_id) AS BIGINT) AS posts, CAST(COUNT(DISTINCT date) AS BIGINT) AS days
      FROM r GROUP BY ALL) u
JOIN latest l USING (experiment_id, arm, user_id)
LEFT JOIN firsts f ON f.user_id = u.user_id
"""

EXPERIMENT_USER_DAYS_SQL = f"""
SELECT experiment_id, date, arm, user_id, CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN 0.0
            ELSE COUNT(*) FILTER (WHERE action = 'like') / COUNT(*) FILTER (WHERE action = 'view') END AS ctr
FROM ({_ARM_ROWS}) GROUP BY ALL
"""

ARM_DAILY_METRICS_SQL = f"""
SELECT experiment_id, date, arm, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       COUNT(*) FILTER (WHERE action = 'like') / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       COUNT(*) FILTER (WHERE action = 'view') / COUNT(DISTINCT user_id) AS views_per_user,
       COUNT(*) FILTER (WHERE action = 'like') / COUNT(DISTINCT user_id) AS likes_per_user
FROM ({_ARM_ROWS}) GROUP BY ALL
"""

ARM_MOMENTS_SQL = f"""
WITH u AS (SELECT experiment_id, arm, user_id, CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
                  CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views
           FROM ({_ARM_ROWS}) GROUP BY ALL),
l AS (SELECT experiment_id, arm, 'likes' AS metric, likes AS v FROM u
      UNION ALL SELECT experiment_id, arm, 'views', views FROM u
      UNION ALL SELECT experiment_id, arm, 'ctr', CASE WHEN views = 0 THEN 0.0 ELSE likes / views END FROM u)
SELECT experiment_id, arm, metric, CAST(COUNT(v) AS BIGINT) AS n, AVG(v) AS mean, VAR_SAMP(v) AS var,
       STDDEV_SAMP(v) AS std
FROM l GROUP BY ALL
"""

SMOOTHED_CTR_SQL = f"""
WITH u AS (SELECT experiment_id, arm, user_id, COUNT(*) FILTER (WHERE action = 'like') AS likes,
                  COUNT(*) FILTER (WHERE action = 'view') AS views FROM ({_ARM_ROWS}) GROUP BY ALL),
g AS (SELECT experiment_id, arm, SUM(likes) / SUM(views) AS g FROM u GROUP BY ALL)
SELECT experiment_id, arm, user_id, (likes + 5 * g) / (views + 5) AS smoothed_ctr FROM u JOIN g USING (experiment_id, arm)
"""

ASSIGN_BUCKET_SQL = """
SELECT user_id, CAST(CAST(('0x' || md5(CAST(user_id AS VARCHAR) || '-' || e.salt)) AS UHUGEINT) % CAST(e.n_buckets AS UHUGEINT) AS INTEGER) AS bucket
FROM (SELECT DISTINCT user_id FROM feed_actions WHERE user_id IS NOT NULL) u,
     (SELECT salt, n_buckets FROM experiments WHERE experiment_id = 1) e
"""

_UNITS = f"({EXPERIMENT_UNITS_SQL})"

COVARIATE_BALANCE_SQL = f"""
WITH u AS (SELECT experiment_id, arm,
                  CASE WHEN gender = 1 THEN 'female' WHEN gender = 0 THEN 'male' ELSE 'unknown' END AS gender,
                  CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age <= 40 THEN '25-40'
                       WHEN age <= 55 THEN '41-55' ELSE '56+' END AS age_group,
                  COALESCE(os, 'NULL') AS os, COALESCE(source, 'NULL') AS source,
                  COALESCE(country, 'NULL') AS country, COALESCE(city, 'NULL') AS city FROM {_UNITS}),
top AS (SELECT experiment_id, city FROM (SELECT experiment_id, city, ROW_NUMBER() OVER (PARTITION BY experiment_id
          ORDER BY COUNT(*) DESC, city) AS r FROM u GROUP BY 1, 2) WHERE r <= 10),
l AS (SELECT experiment_id, arm, 'gender' AS dimension, gender AS value FROM u
      UNION ALL SELECT experiment_id, arm, 'age_group', age_group FROM u
      UNION ALL SELECT experiment_id, arm, 'os', os FROM u UNION ALL SELECT experiment_id, arm, 'source', source FROM u
      UNION ALL SELECT experiment_id, arm, 'country', country FROM u
      UNION ALL SELECT u.experiment_id, arm, 'city', u.city FROM u JOIN top ON top.experiment_id = u.experiment_id
                AND top.city = u.city),
n AS (SELECT experiment_id, arm, COUNT(*) AS n FROM u GROUP BY 1, 2)
SELECT l.experiment_id, dimension, value, l.arm, CAST(COUNT(*) AS BIGINT) AS users, COUNT(*) / MAX(n.n) AS share
FROM l JOIN n ON n.experiment_id = l.experiment_id AND n.arm = l.arm GROUP BY 1, 2, 3, 4
"""

CTR_HISTOGRAM_SQL = f"""
WITH u AS (SELECT experiment_id, arm, ctr FROM {_UNITS}),
r AS (SELECT experiment_id, MIN(ctr) AS lo, (MAX(ctr) - MIN(ctr)) / 50 AS w FROM u GROUP BY 1),
b AS (SELECT u.experiment_id, arm, lo, w,
             CASE WHEN w = 0 THEN 1 ELSE LEAST(CAST(FLOOR((ctr - lo) / w) AS INTEGER) + 1, 50) END AS bin
      FROM u JOIN r USING (experiment_id)),
c AS (SELECT experiment_id, arm, bin, lo, w, COUNT(*) AS users FROM b GROUP BY ALL)
SELECT experiment_id, arm, bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end, CAST(users AS BIGINT) AS users,
       users / SUM(users) OVER (PARTITION BY experiment_id, arm) AS share
FROM c
"""

QUANTILE_SEGMENTS_SQL = f"""
WITH u AS (SELECT experiment_id, arm, views, likes FROM {_UNITS}),
e AS (SELECT experiment_id, arm, quantile_cont(views, 1 / 3) AS v1, quantile_cont(views, 2 / 3) AS v2,
             quantile_cont(likes, 1 / 3) AS l1, quantile_cont(likes, 2 / 3) AS l2 FROM u GROUP BY 1, 2)
SELECT experiment_id, arm,
       CASE WHEN views <= v1 THEN 'low' WHEN views <= v2 THEN 'medium' ELSE 'high' END AS views_segment,
       CASE WHEN likes <= l1 THEN 'low' WHEN likes <= l2 THEN 'medium' ELSE 'high' END AS likes_segment,
       CAST(COUNT(*) AS BIGINT) AS users
FROM u JOIN e USING (experiment_id, arm) GROUP BY ALL
"""

PRE_PERIOD_COVARIATE_SQL = f"""
WITH u AS (SELECT * FROM {_UNITS}),
pre AS (SELECT e.experiment_id, f.* FROM feed_actions f JOIN experiments e
          ON CAST(f.time AS DATE) BETWEEN e.pre_start AND e.pre_end
        WHERE f.action IN ('view', 'like') AND f.time >= TIMESTAMP '2026-01-05'),
pu AS (SELECT experiment_id, user_id, COUNT(*) FILTER (WHERE action = 'like') AS pl,
              COUNT(*) FILTER (WHERE action = 'view') AS pv FROM pre GROUP BY 1, 2),
seg AS (SELECT experiment_id, gender, age, source, os, city, country,
               COUNT(*) FILTER (WHERE action = 'like') / COUNT(*) FILTER (WHERE action = 'view') AS seg_ctr
        FROM pre GROUP BY ALL HAVING COUNT(*) FILTER (WHERE action = 'view') > 0),
fb AS (SELECT experiment_id, AVG(seg_ctr) AS fallback FROM seg GROUP BY 1)
SELECT u.experiment_id, u.arm, u.user_id,
       CASE WHEN COALESCE(pu.pv, 0) > 0 THEN pu.pl / pu.pv ELSE COALESCE(seg.seg_ctr, fb.fallback) END AS hist_ctr,
       COALESCE(pu.pv, 0) > 0 AS has_history
FROM u LEFT JOIN pu ON pu.experiment_id = u.experiment_id AND pu.user_id = u.user_id
LEFT JOIN seg ON seg.experiment_id = u.experiment_id AND seg.gender IS NOT DISTINCT FROM u.gender
  AND seg.age IS NOT DISTINCT FROM u.age AND seg.source IS NOT DISTINCT FROM u.source AND seg.os IS NOT DISTINCT FROM u.os
  AND seg.city IS NOT DISTINCT FROM u.city AND seg.country IS NOT DISTINCT FROM u.country
LEFT JOIN fb ON fb.experiment_id = u.experiment_id
"""


POST_STRATIFY_SQL = f"""
WITH u AS (SELECT * FROM {_UNITS}),
pop AS (SELECT os AS s, COUNT(*) AS n FROM ({DIM_USERS_SQL}) GROUP BY 1),
sh AS (SELECT s, n / SUM(n) OVER () AS share FROM pop),
need AS (SELECT COUNT(*) FILTER (WHERE share > 0) AS k FROM sh),
m AS (SELECT experiment_id, arm, os AS s, AVG(ctr) AS mc FROM u GROUP BY 1, 2, 3),
st AS (SELECT experiment_id, arm, SUM(share * mc) AS strat, COUNT(*) FILTER (WHERE share > 0) AS have
       FROM m JOIN sh ON sh.s IS NOT DISTINCT FROM m.s GROUP BY 1, 2),
raw AS (SELECT experiment_id, arm, AVG(ctr) AS raw FROM u GROUP BY 1, 2),
a AS (SELECT raw.experiment_id, raw.arm, raw.raw, CASE WHEN st.have = (SELECT k FROM need) THEN st.strat END AS strat
      FROM raw LEFT JOIN st USING (experiment_id, arm))
SELECT experiment_id, MAX(raw) FILTER (WHERE arm = 'control') AS raw_control, MAX(raw) FILTER (WHERE arm = 'test') AS raw_test,
       MAX(raw) FILTER (WHERE arm = 'test') - MAX(raw) FILTER (WHERE arm = 'control') AS raw_diff,
       MAX(strat) FILTER (WHERE arm = 'control') AS strat_control, MAX(strat) FILTER (WHERE arm = 'test') AS strat_test,
       MAX(strat) FILTER (WHERE arm = 'test') - MAX(strat) FILTER (WHERE arm = 'control') AS strat_diff
FROM a GROUP BY 1
"""
