"""Cohorts of an audience and their retention against earlier same-weekday cohorts.

A user's cohort is the first date on which they had a row matching the
audience filter; afterwards all of their rows count, whatever the source. The
cohort is found with a window over each user's own user-day rows, so the log
is shuffled once by user and never joined back to a per-user table. Baselines
are medians over earlier cohorts on the target's weekday, taken over the
per-cohort cells, which are bounded by cohorts x lifetimes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import age_band, gender_label, safe_ratio


def audience_user_days(feed_ev: DataFrame, audience: Column) -> DataFrame:
    """Per (user_id, date): views, likes, and the user's cohort date."""
    ud = feed_ev.groupBy("user_id", "date").agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.bool_or(audience).alias("in_audience"))
    cohort = F.min(F.when(F.col("in_audience"), F.col("date"))).over(Window.partitionBy("user_id"))
    return (ud.withColumn("cohort_date", cohort).where(F.col("cohort_date").isNotNull())
            .withColumn("lifetime", F.datediff("date", "cohort_date").cast("int")))


def _is_baseline(cohort: Column, target: dt.date) -> Column:
    return (cohort < F.lit(target)) & (F.dayofweek(cohort) == F.dayofweek(F.lit(target)))


def _compare(long: DataFrame, keys: list[str], target: dt.date, target_name: str) -> DataFrame:
    """Per ``keys``: the target cohort's value, the baseline median and count."""
    is_target = F.col("cohort_date") == F.lit(target)
    base = _is_baseline(F.col("cohort_date"), target)
    return long.groupBy(*keys).agg(
        F.max(F.when(is_target, F.col("value"))).alias(target_name),
        F.median(F.when(base, F.col("value"))).alias("baseline_median"),
        F.count(F.when(base & F.col("value").isNotNull(), 1)).alias("baseline_cohorts"))


def first_touch(feed_ev: DataFrame, msg_ev: DataFrame) -> DataFrame:
    """Per user and service: first active date and the source of the earliest row
    (ties at the same time to the smallest source, NULL last)."""
    rows = (feed_ev.select("user_id", "time", "source", F.lit("feed").alias("service"))
            .unionByName(msg_ev.select("user_id", "time", "source", F.lit("messenger").alias("service"))))
    first = F.min(F.struct("time", F.col("source").isNull().alias("nul"), "source")).alias("f")
    return rows.groupBy("user_id", "service").agg(first).select(
        "user_id", "service", F.to_date("f.time").alias("first_date"), F.col("f.source").alias("source"))


def audience_profile(feed_ev: DataFrame, day: dt.date, audience: Column) -> DataFrame:
    return feed_ev.where((F.col("date") == F.lit(day)) & audience).select(
        "user_id", "post_id", "action", "time", gender_label("gender").alias("gender_label"),
        age_band("age").alias("age_band"), "os", "country", "city")


def first_day_user_metrics(feed_ev: DataFrame, audience: Column, target: dt.date) -> DataFrame:
    """Figures of ``target`` for users whose first day in the audience it is.

    Only that day's rows and earlier ones in the audience matter, so no task holds
    the posts that users saw on other days.
    """
    today, action = F.col("date") == F.lit(target), F.col("action")
    users = feed_ev.where(today | (audience & (F.col("date") < F.lit(target)))).groupBy("user_id").agg(
        F.count_distinct(F.when(today, F.col("post_id"))).alias("posts"),
        F.count_if(today & (action == "view")).alias("views"), F.count_if(today & (action == "like")).alias("likes"),
        F.min(F.when(audience, F.col("date"))).alias("cohort_date"))
    return users.where(F.col("cohort_date") == F.lit(target)).select(
        "user_id", "posts", "views", "likes", safe_ratio("likes", "views").alias("ctr"))


FIRST_DAY_MEASURES = ("users", "posts", "views", "likes", "ctr", "posts_per_user", "views_per_user",
                      "likes_per_user")


def first_day_comparison(feed_ev: DataFrame, aud: DataFrame, target: dt.date) -> DataFrame:
    """First-day figures of each cohort; target against the same-weekday baseline."""
    cohorts = aud.where(F.col("lifetime") == 0).select(F.col("user_id").alias("m_user"), "cohort_date")
    day0 = aud.where(F.col("lifetime") == 0).groupBy("cohort_date").agg(
        F.count("*").alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    # Distinct posts per cohort over its members' first-day rows.
    posts = (feed_ev.select("user_id", "date", "post_id")
             .join(cohorts, (F.col("user_id") == F.col("m_user")) & (F.col("date") == F.col("cohort_date")))
             .select("cohort_date", "post_id").distinct().groupBy("cohort_date")
             .agg(F.count("*").alias("posts")))
    per = day0.join(posts, "cohort_date", "left").select(
        "cohort_date", F.col("users").cast("double").alias("users"),
        F.coalesce(F.col("posts"), F.lit(0)).cast("double").alias("posts"),
        F.col("views").cast("double").alias("views"), F.col("likes").cast("double").alias("likes"),
        safe_ratio("likes", "views").alias("ctr"), safe_ratio("posts", "users").alias("posts_per_user"),
        safe_ratio("views", "users").alias("views_per_user"), safe_ratio("likes", "users").alias("likes_per_user"))
    long = per.select("cohort_date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in FIRST_DAY_MEASURES])).alias("kv")
    ).select("cohort_date", "kv.measure", "kv.value")
    return _compare(long, ["measure"], target, "target_value").select(
        "measure", "target_value", "baseline_median", "baseline_cohorts")


def cohort_matrix(aud: DataFrame, target: dt.date, as_of: dt.date) -> DataFrame:
    limit = F.least(F.datediff(F.lit(as_of), "cohort_date"), F.lit((as_of - target).days))
    cells = aud.where((F.col("lifetime") >= 0) & (F.col("lifetime") <= limit))
    agg = cells.groupBy("cohort_date", "lifetime").agg(
        F.count("*").alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    size = F.max(F.when(F.col("lifetime") == 0, F.col("users"))).over(Window.partitionBy("cohort_date"))
    agg = agg.withColumn("members", size)
    return agg.select(
        "cohort_date", "lifetime", "users", "views", "likes", safe_ratio("likes", "views").alias("ctr"),
        safe_ratio("views", "users").alias("views_per_user"), safe_ratio("likes", "users").alias("likes_per_user"),
        safe_ratio("views", "members").alias("views_per_member"),
        safe_ratio("likes", "members").alias("likes_per_member"),
        safe_ratio("users", "members").alias("retention"))


COHORT_MEASURES = ("users", "ctr", "views_per_user", "likes_per_user", "views_per_member",
                   "likes_per_member", "retention")


def cohort_comparison(matrix: DataFrame, target: dt.date, as_of: dt.date) -> DataFrame:
    long = matrix.select("cohort_date", "lifetime", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in COHORT_MEASURES
    ])).alias("kv")).select("cohort_date", "lifetime", "kv.measure", "kv.value")
    long = long.where((F.col("cohort_date") == F.lit(target)) | _is_baseline(F.col("cohort_date"), target))
    cmp = _compare(long, ["lifetime", "measure"], target, "target_value")
    spark = matrix.sparkSession
    grid = spark.range((as_of - target).days + 1).select(F.col("id").cast("int").alias("lifetime")).select(
        "lifetime", F.explode(F.array(*[F.lit(m) for m in COHORT_MEASURES])).alias("measure"))
    out = grid.join(cmp, ["lifetime", "measure"], "left")
    return out.select("lifetime", "measure", "target_value", "baseline_median",
                      F.coalesce(F.col("baseline_cohorts"), F.lit(0)).cast("bigint").alias("baseline_cohorts"))


def rolling_retention(aud: DataFrame, target: dt.date, horizon: int = 14) -> DataFrame:
    """Share of each cohort whose last active lifetime within the horizon is >= d."""
    wanted = aud.where((F.col("cohort_date") == F.lit(target)) | _is_baseline(F.col("cohort_date"), target))
    last = (wanted.where(F.col("lifetime").between(0, horizon)).groupBy("cohort_date", "user_id")
            .agg(F.max("lifetime").alias("last")))
    reached = (last.select("cohort_date", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("day"))
               .groupBy("cohort_date", "day").agg(F.count("*").alias("n")))
    sizes = last.groupBy("cohort_date").agg(F.count("*").alias("members"))
    grid = sizes.select("cohort_date", "members", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day"))
    shares = grid.join(reached, ["cohort_date", "day"], "left").select(
        "cohort_date", "day", (F.coalesce(F.col("n"), F.lit(0)) / F.col("members")).alias("value"))
    return _compare(shares, ["day"], target, "target_share").select(
        F.col("day").cast("int").alias("day"), "target_share", "baseline_median", "baseline_cohorts")


SEGMENT_DIMENSIONS = ("gender", "os", "country", "city")


def top_values(feed: DataFrame, col: str, k: int = 3) -> DataFrame:
    """The ``k`` values of ``col`` with the most distinct users (ties to the smaller value).

    The limit is the feature: a top-k report over per-value counts.
    """
    counts = feed.select(col, "user_id").distinct().groupBy(col).agg(F.count("*").alias("users"))
    return counts.orderBy(F.col("users").desc(), F.col(col).asc_nulls_first()).limit(k).select(col)


def segment_retention(feed_ev: DataFrame, feed_all: DataFrame, aud: DataFrame, target: dt.date,
                      as_of: dt.date) -> DataFrame:
    members = aud.where(F.col("lifetime") == 0).select(F.col("user_id").alias("m_user"), "cohort_date")
    members = members.where((F.col("cohort_date") == F.lit(target)) | _is_baseline(F.col("cohort_date"), target))
    first_rows = feed_ev.join(members, (F.col("user_id") == F.col("m_user")) & (F.col("date") == F.col("cohort_date")))
    segs = first_rows.groupBy(F.col("m_user").alias("user_id"), "cohort_date").agg(*[
        F.min(F.struct(F.col("time"), F.col(d).cast("string").alias("v"))).getField("v").alias(d)
        for d in SEGMENT_DIMENSIONS])
    for d in ("country", "city"):
        # Three rows, so broadcasting them is safe at any scale.
        top = top_values(feed_all, d).select(F.col(d).alias("_tv"), F.lit(True).alias(f"_top_{d}"))
        segs = segs.join(F.broadcast(top), F.col(d).eqNullSafe(F.col("_tv")), "left").drop("_tv")
        segs = segs.withColumn(d, F.when(F.col(f"_top_{d}"), F.col(d))).withColumn(
            f"_keep_{d}", F.coalesce(F.col(f"_top_{d}"), F.lit(False))).drop(f"_top_{d}")
    limit = F.least(F.datediff(F.lit(as_of), "cohort_date"), F.lit((as_of - target).days))
    active = aud.select("user_id", "lifetime").join(segs, "user_id").where(
        (F.col("lifetime") >= 0) & (F.col("lifetime") <= limit))
    pairs = F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value"), F.lit(True).alias("keep")),
        F.struct(F.lit("os").alias("dimension"), F.col("os").alias("value"), F.lit(True).alias("keep")),
        F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value"),
                 F.col("_keep_country").alias("keep")),
        F.struct(F.lit("city").alias("dimension"), F.col("city").alias("value"), F.col("_keep_city").alias("keep")))
    long = (active.select("cohort_date", "lifetime", F.explode(pairs).alias("d"))
            .where(F.col("d.keep")).select("cohort_date", "lifetime", "d.dimension", "d.value"))
    cells = long.groupBy("cohort_date", "dimension", "value", "lifetime").agg(F.count("*").alias("active"))
    day0 = F.max(F.when(F.col("lifetime") == 0, F.col("active"))).over(
        Window.partitionBy("cohort_date", "dimension", "value"))
    cells = cells.withColumn("value_ret", safe_ratio(F.col("active"), day0))
    cmp = cells.select("cohort_date", "dimension", "value", "lifetime", F.col("value_ret").alias("ret"))
    cmp = cmp.withColumnRenamed("value", "segment").withColumnRenamed("ret", "value")
    out = _compare(cmp, ["dimension", "segment", "lifetime"], target, "target_retention")
    return out.select("dimension", F.col("segment").alias("value"), F.col("lifetime").cast("int"),
                      "target_retention", "baseline_median", "baseline_cohorts").where(
        F.col("target_retention").isNotNull() | (F.col("baseline_cohorts") > 0))
