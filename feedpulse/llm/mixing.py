"""Mixing sources to target weights with whole-document repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.scratch import Scratch
from feedpulse.llm.tables import corpus_table

MAX_REPEATS = 3.0
#: Weights given to the sources in code point order, repeating.
DEFAULT_WEIGHTS = (5, 2, 1)
#: Hash seeds tried per source; the one whose draws come nearest to the target is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sizes: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS) -> DataFrame:
    """Give the sources of ``sizes`` the listed weights in turn, by code point, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])


def source_targets(weighted: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share the total size by weight; no target exceeds ``max_repeats`` times its source's size.

    Sources are taken by the factor at which they reach their limit. Those
    reached before the common factor settles stay at their limit, and the others
    share the rest. The input has one row per source: source, source_size, weight.
    """
    limited = weighted.withColumn("limit", F.col("source_size") * F.lit(max_repeats)).withColumn(
        "reached", F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).otherwise(F.lit(float("inf"))))
    order = Window.orderBy("reached", F.col("source").asc_nulls_first())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    factors = limited.withColumn("factor", (F.sum("source_size").over(Window.partitionBy()) - before) / F.nullif(rest, F.lit(0.0)))
    # The first source whose limit lies beyond the factor fixes the factor of all that follow.
    settled = factors.withColumn("open", F.col("reached") >= F.col("factor"))
    common = F.first(F.when(F.col("open"), F.col("factor")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("limit"), F.coalesce(common * F.col("weight"), F.col("limit")))
    return settled.select("source", "source_size", target.alias("target"))


def mixture_copies(sized: DataFrame, weights: DataFrame | None = None, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add source_size, target and copies to rows with ``source``, ``size`` and ``draw_key``.

    The repetition rate of a source is its target over its size. A document is
    taken floor(rate) times, and once more when a hash of its key falls below the
    rate's fraction. Of several hash seeds each source uses the one whose taken
    size is nearest to its target, so that a few long documents do not upset small
    sources. ``weights`` has (source, weight); sources without one get 0.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = repeating_weights(sizes)
    else:
        given = weights.select(F.col("source").alias("given"), "weight")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given").fillna(0.0, ["weight"])
    scratch = Scratch(sized.sparkSession, "mixing")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = scratch.keep(source_targets(weighted, max_repeats).withColumn("rate", rate), "rates")
    rates = rates.withColumnRenamed("source", "rated")

    def draw(seed: Column) -> Column:
        return F.pmod(F.xxhash64("draw_key", seed), F.lit(1 << 40)) / F.lit(float(1 << 40))

    same = F.col("source").eqNullSafe(F.col("rated"))
    fraction = F.col("rate") - F.floor("rate")
    drawn = sized.join(rates, same).groupBy("source").agg(
        F.max(fraction * F.col("source_size")).alias("wanted"),
        *[F.sum(F.when(draw(F.lit(seed)) < fraction, F.col("size")).otherwise(0)).alias(f"taken_{seed}") for seed in range(SEEDS)])
    errors = F.array(*[F.struct(F.abs(F.col(f"taken_{seed}") - F.col("wanted")).alias("error"), F.lit(seed).alias("seed"))
                       for seed in range(SEEDS)])
    seeds = drawn.select(F.col("source").alias("seeded"), F.array_min(errors)["seed"].alias("seed"))
    plan = scratch.keep(rates.join(seeds, F.col("rated").eqNullSafe(F.col("seeded"))).drop("seeded"), "plan")
    return sized.join(plan, same).withColumn(
        "copies", (F.floor("rate") + (draw(F.col("seed")) < fraction).cast("int")).cast("int")).drop("rated", "rate", "seed")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, text: str = "text", source: str = "source",
                key: str = "doc_id", max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every document as often as the mixture takes it, with its columns unchanged.

    Texts without words weigh nothing and follow their source's rate. Repeated
    rows with the same key are taken alike. Reruns give the same result.
    """
    sized = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"),
                        word_count(F.col(text)).alias("size"), F.col(key).alias("draw_key"))
    taken = mixture_copies(sized, weights, max_repeats)
    return taken.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("row.*")


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, with its source's size and target."""
    sized = corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.col("doc_id").alias("draw_key"))
    sized = Scratch(spark, "mixing").keep(sized, "sizes")
    taken = mixture_copies(sized)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
