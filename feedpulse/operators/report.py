"""Daily report sections over a trailing window of dates.

Each section aggregates the shared user-day table, then joins a date spine so
days without activity appear with zeros. Spines and sections are bounded by the
number of days in the window, never by the number of users or events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import date_spine, safe_ratio, week_status

DAU_COLUMNS = ("total_users", "feed_only_users", "messenger_only_users", "both_services_users")


def complete_dates(spark: SparkSession, daily: DataFrame, start: dt.date, end: dt.date,
                   columns: dict[str, str], by: tuple[str, ...] = ()) -> DataFrame:
    """Add the dates missing from ``daily`` (per ``by`` key when given) and fill
    ``columns`` with zeros of their type.

    Without keys the spine is the date range; with keys, every key seen in
    ``daily`` generates its own dates, so no cross join is needed.
    """
    if by:
        grid = daily.select(*by).distinct().select(
            *by, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
        out = grid.join(daily, [*by, "date"], "left")
    else:
        out = date_spine(spark, start, end).join(daily, "date", "left")
    fills = [F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in columns.items()]
    keep = [c for c in out.columns if c not in columns]
    return out.select(*keep, *fills)


def dau_counts(ud: DataFrame) -> DataFrame:
    """Per date: total, feed-only, messenger-only and both-services users."""
    return ud.groupBy("date").agg(
        F.count("*").alias("total_users"),
        F.count_if(F.col("is_feed") & ~F.col("is_messenger")).alias("feed_only_users"),
        F.count_if(~F.col("is_feed") & F.col("is_messenger")).alias("messenger_only_users"),
        F.count_if(F.col("is_feed") & F.col("is_messenger")).alias("both_services_users"))


def dau(spark: SparkSession, ud: DataFrame, as_of: dt.date, days: int = 14,
        with_status: bool = True) -> DataFrame:
    start = as_of - dt.timedelta(days=days - 1)
    daily = dau_counts(ud.where(F.col("date").between(start, as_of)))
    out = complete_dates(spark, daily, start, as_of, {c: "bigint" for c in DAU_COLUMNS})
    out = out.select("date", *DAU_COLUMNS)
    if with_status:
        out = out.withColumn("week_status", week_status("date", as_of))
    return out


def new_users(spark: SparkSession, ud_all: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """First-time users of the app, feed and messenger per date, plus both-service users.

    ``ud_all`` must hold all history up to ``as_of``, since "first" looks back.
    First dates come from a window over each user's own days, so the table is read once.
    """
    start = as_of - dt.timedelta(days=days - 1)
    user = Window.partitionBy("user_id")
    dated = ud_all.select(
        "date", "is_feed", "is_messenger", F.min("date").over(user).alias("first_app"),
        F.min(F.when(F.col("is_feed"), F.col("date"))).over(user).alias("first_feed"),
        F.min(F.when(F.col("is_messenger"), F.col("date"))).over(user).alias("first_messenger"))
    new_feed, new_messenger = F.col("first_feed") == F.col("date"), F.col("first_messenger") == F.col("date")
    daily = dated.where(F.col("date").between(start, as_of)).groupBy("date").agg(
        F.count_if(F.col("first_app") == F.col("date")).alias("new_app_users"),
        F.count_if(new_feed).alias("new_feed_users"),
        F.count_if(new_messenger).alias("new_messenger_users"),
        F.count_if(F.col("is_feed") & F.col("is_messenger")).alias("both_first_users"),
        F.count_if(new_feed & new_messenger).alias("both_first_time_users"))
    cols = ["new_app_users", "new_feed_users", "new_messenger_users", "both_first_users",
            "both_first_time_users"]
    out = complete_dates(spark, daily, start, as_of, {c: "bigint" for c in cols})
    return out.select("date", *cols).withColumn("week_status", week_status("date", as_of))


def daily_activity(spark: SparkSession, ud: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    start = as_of - dt.timedelta(days=days - 1)
    daily = ud.where(F.col("date").between(start, as_of)).groupBy("date").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.sum("messages").alias("messages"))
    out = complete_dates(spark, daily, start, as_of, {"views": "bigint", "likes": "bigint", "messages": "bigint"})
    return out.select(
        "date", "views", "likes", safe_ratio("likes", "views", 0.0).alias("ctr"), "messages",
        week_status("date", as_of).alias("week_status"))


def retention_counts(ud_all: DataFrame, as_of: dt.date) -> DataFrame:
    """Users of cohorts as_of-14..as_of-7 active on each lifetime day 0..7.

    The first date comes from a window over the user's own rows, so the
    user-day table is shuffled once by user and never joined back.
    """
    first = F.min("date").over(Window.partitionBy("user_id"))
    lo, hi = as_of - dt.timedelta(days=14), as_of - dt.timedelta(days=7)
    cells = (ud_all.select("user_id", "date", first.alias("cohort_date"))
             .where(F.col("cohort_date").between(lo, hi))
             .withColumn("lifetime", F.datediff("date", "cohort_date"))
             .where(F.col("lifetime").between(0, 7)))
    return (cells.groupBy("cohort_date", F.col("lifetime").cast("int").alias("lifetime"))
            .agg(F.count("*").alias("users")))


def returning_share(ud: DataFrame, as_of: dt.date) -> DataFrame:
    window = ud.where(F.col("date").between(as_of - dt.timedelta(days=7), as_of))
    per_user = window.groupBy("user_id").agg(
        F.bool_or(F.col("date") == F.lit(as_of)).alias("today"),
        F.bool_or(F.col("date") < F.lit(as_of)).alias("before"))
    totals = per_user.agg(
        F.count_if("today").alias("active_users"),
        F.count_if(F.col("today") & F.col("before")).alias("returning_users"))
    return totals.select(
        F.lit(as_of).alias("date"), "active_users", "returning_users",
        safe_ratio("returning_users", "active_users").alias("returning_share"))


def feed_per_user(spark: SparkSession, feed_ev: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    start = as_of - dt.timedelta(days=days - 1)
    per_user = (feed_ev.where(F.col("date").between(start, as_of))
                .groupBy("date", "user_id").agg(
                    F.count_distinct("post_id").alias("posts"),
                    F.count_if(F.col("action") == "view").alias("views"),
                    F.count_if(F.col("action") == "like").alias("likes")))
    daily = per_user.groupBy("date").agg(
        F.avg("posts").alias("avg_posts"), F.avg("views").alias("avg_views"),
        F.avg("likes").alias("avg_likes"),
        F.avg(safe_ratio("likes", "views", 0.0)).alias("avg_ctr"))
    cols = {"avg_posts": "double", "avg_views": "double", "avg_likes": "double", "avg_ctr": "double"}
    out = complete_dates(spark, daily, start, as_of, cols)
    return out.select("date", *cols).withColumn("week_status", week_status("date", as_of))


def messenger_summary(spark: SparkSession, msg_ev: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    start = as_of - dt.timedelta(days=days - 1)
    daily = msg_ev.where(F.col("date").between(start, as_of)).groupBy("date").agg(
        F.count_distinct("user_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.count("*").alias("messages"))
    out = complete_dates(spark, daily, start, as_of, {"senders": "bigint", "receivers": "bigint", "messages": "bigint"})
    return out.select(
        "date", "senders", "receivers", "messages",
        safe_ratio("senders", "receivers", 0.0).alias("sender_to_receiver_ratio"),
        safe_ratio("messages", "senders", 0.0).alias("messages_per_sender"),
        week_status("date", as_of).alias("week_status"))


def user_day_sources(feed_ev: DataFrame, msg_ev: DataFrame) -> DataFrame:
    """Per (date, user): the source of the earliest active row that day over both
    logs (ties to the smaller source), and which services were used."""
    rows = (feed_ev.select("date", "user_id", "time", "source", F.lit(True).alias("f"), F.lit(False).alias("m"))
            .unionByName(msg_ev.select("date", "user_id", "time", "source",
                                       F.lit(False).alias("f"), F.lit(True).alias("m"))))
    return rows.groupBy("date", "user_id").agg(
        F.min(F.struct("time", "source")).getField("source").alias("source"),
        F.bool_or("f").alias("is_feed"), F.bool_or("m").alias("is_messenger"))


def dau_by_source(uds: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    start = as_of - dt.timedelta(days=days - 1)
    window = uds.where(F.col("date").between(start, as_of))
    daily = window.groupBy("date", "source").agg(
        F.count("*").alias("total_users"),
        F.count_if(F.col("is_feed") & ~F.col("is_messenger")).alias("feed_only_users"),
        F.count_if(~F.col("is_feed") & F.col("is_messenger")).alias("messenger_only_users"),
        F.count_if(F.col("is_feed") & F.col("is_messenger")).alias("both_services_users"))
    # Every (date, source) pair for the sources seen in the window: each source
    # row generates its dates, so no cross join is needed.
    grid = (daily.select("source").distinct()
            .select("source", F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("date")))
    out = grid.join(daily, ["date", "source"], "left")
    return out.select("date", "source", *[
        F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in DAU_COLUMNS])


def source_mix(uds: DataFrame, as_of: dt.date) -> DataFrame:
    per_source = uds.where(F.col("date") == F.lit(as_of)).groupBy("source").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("is_feed") & ~F.col("is_messenger")).alias("feed_only"),
        F.count_if(~F.col("is_feed") & F.col("is_messenger")).alias("messenger_only"),
        F.count_if(F.col("is_feed") & F.col("is_messenger")).alias("both"))
    # One row per source value: a window over all of them is bounded by the sources.
    everyone = F.sum("users").over(Window.partitionBy())
    return per_source.select(
        "source", "users",
        safe_ratio(F.col("users"), everyone).alias("share_of_dau"),
        safe_ratio("feed_only", "users").alias("feed_only_share"),
        safe_ratio("messenger_only", "users").alias("messenger_only_share"),
        safe_ratio("both", "users").alias("both_share"))


def week_over_week(daily_tables: list[DataFrame], as_of: dt.date) -> DataFrame:
    """Per metric: value on as_of, value on as_of - 7 and the relative change.

    ``daily_tables`` are date-keyed tables (zero-filled); every other numeric
    column is a metric.
    """
    prev = as_of - dt.timedelta(days=7)
    longs = []
    for table in daily_tables:
        metrics = [c for c, t in table.dtypes if c != "date" and t in ("bigint", "double", "int")]
        longs.append(table.where(F.col("date").isin(as_of, prev)).select(
            "date", F.explode(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                for m in metrics])).alias("kv")).select("date", "kv.metric", "kv.value"))
    long = longs[0]
    for other in longs[1:]:
        long = long.unionByName(other)
    out = long.groupBy("metric").agg(
        F.max(F.when(F.col("date") == F.lit(as_of), F.col("value"))).alias("current"),
        F.max(F.when(F.col("date") == F.lit(prev), F.col("value"))).alias("previous"))
    return out.select(
        "metric", "current", "previous",
        F.when(F.col("previous") != 0,
               (F.col("current") - F.col("previous")) / F.col("previous")).alias("change"))


def period_overlay(daily_dau: DataFrame, as_of: dt.date, shift: int = 7) -> DataFrame:
    """This week's daily users beside last week's, moved forward ``shift`` days."""
    start = as_of - dt.timedelta(days=shift - 1)
    current = daily_dau.where(F.col("date").between(start, as_of)).select(
        "date", F.lit("current").alias("period"), F.col("total_users").alias("value"))
    previous = daily_dau.where(
        F.col("date").between(start - dt.timedelta(days=shift), as_of - dt.timedelta(days=shift))
    ).select(F.date_add("date", shift).alias("date"), F.lit("previous").alias("period"),
             F.col("total_users").alias("value"))
    out = current.unionByName(previous)
    return out.withColumn(
        "is_label", (F.col("period") == "current") & F.col("date").isin(start, as_of))


def retention_summary(counts: DataFrame) -> DataFrame:
    """Share matrix of the cohorts in ``counts`` with day-7 mean, best, worst and spread."""
    day0 = F.sum(F.when(F.col("lifetime") == 0, F.col("users")))
    shares = [
        F.coalesce(safe_ratio(F.sum(F.when(F.col("lifetime") == k, F.col("users"))), day0),
                   F.lit(0.0)).alias(f"d{k}") for k in range(1, 8)]
    matrix = counts.groupBy("cohort_date").agg(day0.cast("bigint").alias("day0_users"), *shares)
    matrix = matrix.where(F.col("day0_users") > 0)
    # At most eight cohorts, so windows over all of them are bounded.
    full = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_best = Window.partitionBy().orderBy(F.col("d7").desc(), F.col("cohort_date")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    by_worst = Window.partitionBy().orderBy(F.col("d7").asc(), F.col("cohort_date")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return matrix.select(
        "cohort_date", "day0_users", *[f"d{k}" for k in range(1, 8)],
        F.avg("d7").over(full).alias("day7_mean"),
        (F.col("cohort_date") == F.first("cohort_date").over(by_best)).alias("is_best"),
        (F.col("cohort_date") == F.first("cohort_date").over(by_worst)).alias("is_worst"),
        ((F.max("d7").over(full) - F.min("d7").over(full)) * 100).alias("spread_points"))


# Section of each week-over-week metric in the daily report, and metrics shown as percents.
REPORT_SECTIONS = {
    "total_users": "users", "feed_only_users": "users", "messenger_only_users": "users",
    "both_services_users": "users", "new_app_users": "new_users", "new_feed_users": "new_users",
    "new_messenger_users": "new_users", "views": "activity", "likes": "activity", "ctr": "activity",
    "messages": "activity", "avg_posts": "feed", "avg_views": "feed", "avg_likes": "feed", "avg_ctr": "feed",
    "senders": "messenger", "receivers": "messenger", "messages_per_sender": "messenger",
}
PERCENT_METRICS = ("ctr", "avg_ctr", "day7_mean")
RATIO_METRICS = ("avg_posts", "avg_views", "avg_likes", "messages_per_sender", "spread_points")


def display_number(value: str | F.Column, metric: F.Column) -> F.Column:
    """Percent with two decimals for rates; K or M for large counts; two decimals for ratios."""
    v = F.col(value) if isinstance(value, str) else value
    pct = metric.isin(*PERCENT_METRICS) | metric.startswith("share_")
    ratio = metric.isin(*RATIO_METRICS)
    return (F.when(v.isNull(), F.lit("n/a"))
            .when(pct, F.format_string("%.2f%%", v * 100))
            .when(ratio, F.format_string("%.2f", v))
            .when(F.abs(v) >= 1e6, F.format_string("%.2fM", v / 1e6))
            .when(F.abs(v) >= 1e3, F.format_string("%.2fK", v / 1e3))
            .otherwise(F.format_string("%.0f", v)))


def daily_report(wow: DataFrame, retention: DataFrame, mix: DataFrame, returning: DataFrame) -> DataFrame:
    """Report rows: section, metric, value, change, direction and display text.

    Sources have their share of the day's users and the service mix of their own users.
    """
    sections = F.create_map(*[x for k, v in REPORT_SECTIONS.items() for x in (F.lit(k), F.lit(v))])
    main = wow.select(sections[F.col("metric")].alias("section"), "metric", F.col("current").alias("value"),
                      "change")
    ret = retention.select(F.lit("retention").alias("section"), F.explode(F.array(
        F.struct(F.lit("day7_mean").alias("metric"), F.col("day7_mean").alias("value")),
        F.struct(F.lit("spread_points").alias("metric"), F.col("spread_points").alias("value")))).alias("kv")
    ).select("section", "kv.metric", "kv.value").distinct().withColumn("change", F.lit(None).cast("double"))
    back = returning.select(F.lit("retention").alias("section"), F.lit("share_returning").alias("metric"),
                            F.col("returning_share").alias("value"), F.lit(None).cast("double").alias("change"))
    shares = {"share_": "share_of_dau", "share_feed_only_": "feed_only_share", "share_messenger_only_": "messenger_only_share",
              "share_both_": "both_share"}
    src = mix.select(F.lit("sources").alias("section"), F.explode(F.array(*[
        F.struct(F.concat(F.lit(name), F.coalesce("source", F.lit("NULL"))).alias("metric"), F.col(share).alias("value"))
        for name, share in shares.items()])).alias("kv"), F.lit(None).cast("double").alias("change")).select(
        "section", "kv.metric", "kv.value", "change")
    rows = main.unionByName(ret).unionByName(back).unionByName(src)
    direction = (F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down")
                 .when(F.col("change") == 0, "flat"))
    change_text = F.when(F.col("change").isNotNull(), F.format_string(" (%+.2f%% WoW)", F.col("change") * 100)) \
        .otherwise(F.lit(""))
    return rows.select("section", "metric", "value", "change", direction.alias("direction"),
                       F.concat(display_number("value", F.col("metric")), change_text).alias("display_text"))
