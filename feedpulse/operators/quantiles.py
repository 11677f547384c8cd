"""Exact quantiles of large groups without holding a group in one task.

``percentile`` keeps a map of every distinct value of a group in one
aggregation buffer, which does not scale to an experiment arm or a table
column. Here each group is reduced to (value, count) rows and cut into ranges
at approximate quantiles. Bucket totals give each bucket's rank offset (a
window over at most ``buckets`` rows per group), which locates the bucket of
every wanted rank; running counts are then taken inside those buckets only.
The two order statistics around position (n - 1) * p are combined by linear
interpolation, which matches ``percentile`` (and NumPy's default) exactly.

Per-group tables (edges, bucket offsets, wanted ranks) are broadcast; they are
bounded by groups x buckets, and the callers have few groups (experiment arms,
table columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys..., v, cnt) for the non-NULL values of ``value``."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("v"))
            .agg(F.count("*").alias("cnt")))


def _bucketed(counts: DataFrame, keys: list[str], buckets: int) -> tuple[DataFrame, DataFrame]:
    probs = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy(*keys).agg(F.percentile_approx("v", probs, 10000).alias("_edges"))
    x = counts.join(F.broadcast(edges), keys)
    x = x.withColumn("_b", F.expr("size(filter(_edges, e -> e < v))")).drop("_edges")
    totals = x.groupBy(*keys, "_b").agg(F.sum("cnt").alias("_bn"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_bn").over(wb), F.lit(0)))
    totals = totals.withColumn("n", F.sum("_bn").over(Window.partitionBy(*keys)))
    return x, totals


def exact_quantiles(counts: DataFrame, keys: Sequence[str], probs: Sequence[float],
                    buckets: int = 64) -> DataFrame:
    """Per group and probability p: the value at position (n - 1) * p, linearly
    interpolated between the two closest ranks. Returns (keys..., p, q)."""
    keys = list(keys)
    if not keys:
        raise ValueError("exact_quantiles needs at least one key column")
    x, totals = _bucketed(counts, keys, buckets)
    sizes = totals.select(*keys, "n").distinct()
    grid = sizes.select(*keys, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    grid = grid.withColumn("_h", (F.col("n") - 1) * F.col("p")).withColumn("_lo", F.floor("_h").cast("long"))
    grid = grid.withColumn("_hi", F.least(F.col("_lo") + 1, F.col("n") - 1)).withColumn(
        "_frac", F.col("_h") - F.col("_lo"))
    targets = grid.select(*keys, "p", "_frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("which"), F.col("_lo").alias("rank")),
        F.struct(F.lit("hi").alias("which"), F.col("_hi").alias("rank")))).alias("t")).select(
        *keys, "p", "_frac", "t.which", "t.rank")
    # The bucket holding each wanted rank.
    located = targets.join(F.broadcast(totals.select(*keys, "_b", "_off", "_bn")), keys).where(
        (F.col("rank") >= F.col("_off")) & (F.col("rank") < F.col("_off") + F.col("_bn")))
    wanted = located.select(*keys, "_b", "_off").distinct()
    inside = x.join(F.broadcast(wanted), [*keys, "_b"])
    wv = Window.partitionBy(*keys, "_b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("before", F.col("_off") + F.coalesce(F.sum("cnt").over(wv), F.lit(0)))
    found = inside.join(F.broadcast(located.select(*keys, "_b", "p", "_frac", "which", "rank")), [*keys, "_b"]).where(
        (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("cnt")))
    out = found.groupBy(*keys, "p").agg(
        F.max(F.when(F.col("which") == "lo", F.col("v"))).alias("_a"),
        F.max(F.when(F.col("which") == "hi", F.col("v"))).alias("_z"), F.first("_frac").alias("_f"))
    return out.select(*keys, "p", (F.col("_a") + (F.col("_z") - F.col("_a")) * F.col("_f")).alias("q"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group: the exact median of ``value`` (mean of the two middle values)."""
    q = exact_quantiles(value_counts(df, keys, value), keys, [0.5])
    return q.select(*keys, F.col("q").alias(name))
