"""Distributed resampling: bootstrap, Poisson bootstrap and relabelling.

Units with equal values are interchangeable, so the bootstrap and relabelling
draw how many units of each distinct value enter a replicate: a multinomial
split of the arm size, and a multivariate hypergeometric split of the test size.
This has the distribution of drawing single units, and its cost follows the
number of distinct values (pairs of likes and views), not the number of users.
Replicates are dealt to tasks in chunks of fixed size. Each chunk has its own
generator, seeded by (seed, experiment, arm, chunk), and values are sorted, so
results depend on the seed and an experiment's own data only.

The Poisson bootstrap gives every unit its own weights. They depend only on (seed,
experiment, arm, replicate, user) through a counter-based hash; units are dealt
to hash blocks, and each block emits one row of partial sums per replicate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_UNITS = 20000        # target units per block of the Poisson bootstrap
WEIGHT_CELLS = 5_000_000   # replicate x value weights held at once inside a task
HASHED_CELLS = 500_000     # replicate x unit weights hashed at once; hashing holds several arrays of this size
CHUNK_REPS = 500           # replicates drawn by one generator
ARM_CODE = {"control": 0, "test": 1, "pool": 2}


def block_count(units: DataFrame, by: list[str]) -> int:
    """Blocks per group so that a block holds about BLOCK_UNITS units (a scalar)."""
    largest = units.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    return max(1, math.ceil(largest / BLOCK_UNITS))


def with_blocks(units: DataFrame, blocks: int) -> DataFrame:
    return units.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int"))


def rep_chunk(n_units: int) -> int:
    """Replicates drawn at once so that a chunk's weight matrix stays bounded."""
    return max(1, min(1000, WEIGHT_CELLS // max(n_units, 1)))


def _sums_schema(stats: list[str]) -> T.StructType:
    return T.StructType([T.StructField("experiment_id", T.LongType()), T.StructField("arm", T.StringType()),
                         T.StructField("rep", T.IntegerType()),
                         *[T.StructField(f"s_{s}", T.DoubleType()) for s in stats]])


def _drawn_sums(units: DataFrame, stats: list[str], taken: Column, reps: int, seed: int, replace: bool) -> DataFrame:
    """Per (experiment, arm, rep): sums of ``stats`` over as many drawn units as ``taken`` marks."""
    arm = ["experiment_id", "arm"]
    alike = units.groupBy(*arm, *stats).agg(F.count("*").alias("units"), F.count_if(taken).alias("taken"))
    # One row per arm with its distinct values, repeated for every chunk of replicates.
    values = alike.groupBy(*arm).agg(
        F.sum("taken").alias("taken"),
        F.array_sort(F.collect_list(F.struct(*[F.col(s).cast("double").alias(s) for s in stats], "units"))).alias("alike"))
    chunks = values.select(
        *arm, "taken", *[F.col(f"alike.{name}").alias(name) for name in (*stats, "units")],
        F.explode(F.sequence(F.lit(0), F.lit((reps - 1) // CHUNK_REPS))).alias("chunk"))
    schema = _sums_schema(stats)

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                x = np.column_stack([np.asarray(row[s], dtype=float) for s in stats])
                sizes = np.asarray(row["units"], dtype=np.int64)
                rng = np.random.default_rng([seed, row["experiment_id"], ARM_CODE[row["arm"]], row["chunk"]])
                first = row["chunk"] * CHUNK_REPS
                last = min(reps, first + CHUNK_REPS)
                step = rep_chunk(len(sizes))
                sums = []
                for low in range(first, last, step):
                    count = min(step, last - low)
                    if replace:
                        weights = rng.multinomial(row["taken"], sizes / sizes.sum(), size=count)
                    else:
                        weights = rng.multivariate_hypergeometric(sizes, row["taken"], size=count, method="marginals")
                    sums.append(weights @ x)
                out = pd.DataFrame(np.concatenate(sums), columns=[f"s_{s}" for s in stats])
                yield out.assign(experiment_id=row["experiment_id"], arm=row["arm"],
                                 rep=np.arange(first, last, dtype=np.int32))[schema.fieldNames()]

    # A chunk is few bytes but takes long to draw, so chunks are dealt by cores instead of by size.
    cores = units.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(cores, *arm, "chunk").mapInPandas(draw, schema)


def bootstrap_sums(units: DataFrame, stats: list[str], reps: int, seed: int) -> DataFrame:
    """Per (experiment, arm, rep): sums of ``stats`` over a with-replacement
    resample of the arm at its own size."""
    return _drawn_sums(units, stats, F.lit(True), reps, seed, replace=True)


def relabel_sums(units: DataFrame, stats: list[str], reps: int, seed: int) -> DataFrame:
    """Per (experiment, rep): sums of ``stats`` over the units relabelled 'test'
    when arm labels are shuffled among all units at fixed arm sizes.

    NumPy draws from up to a billion units per experiment and raises beyond."""
    pool = units.withColumn("is_test", F.col("arm") == "test").withColumn("arm", F.lit("pool"))
    return _drawn_sums(pool, stats, F.col("is_test"), reps, seed, replace=False).drop("arm")


_C1 = np.uint64(0x9E3779B97F4A7C15)


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def poisson_weights(seed: int, group: int, users: np.ndarray, reps: np.ndarray) -> np.ndarray:
    """Poisson(1) weights, shape (len(reps), len(users)), a function of
    (seed, group, replicate, user) only; a group is one arm of an experiment."""
    with np.errstate(over="ignore"):
        base = _mix64(np.uint64(seed) * _C1 + _mix64(np.asarray([group], dtype=np.uint64)))
        u_key = _mix64(users.astype(np.uint64) ^ base)
        h = _mix64(u_key[None, :] + (reps.astype(np.uint64)[:, None] + np.uint64(1)) * _C1)
    uniform = (h >> np.uint64(11)).astype(np.float64) * (1.0 / 9007199254740992.0)
    k = np.arange(40)
    cdf = np.cumsum(np.exp(-1.0 - np.array([math.lgamma(i + 1) for i in k])))
    return np.searchsorted(cdf, uniform, side="right").astype(float)


def poisson_block_sums(x: np.ndarray, users: np.ndarray, seed: int, group: int, reps: int) -> np.ndarray:
    """Weighted sums of the columns of ``x`` for every replicate, holding the weights of a few replicates at a time."""
    sums = np.empty((reps, x.shape[1]))
    step = max(1, HASHED_CELLS // max(len(users), 1))
    for lo in range(0, reps, step):
        hi = min(reps, lo + step)
        sums[lo:hi] = poisson_weights(seed, group, users, np.arange(lo, hi)) @ x
    return sums


def poisson_sums(units: DataFrame, stats: list[str], reps: int, seed: int) -> DataFrame:
    blocks = block_count(units, ["experiment_id", "arm"])
    b = with_blocks(units.select("experiment_id", "arm", "user_id", *stats), blocks)
    schema = _sums_schema(stats)

    def fn(key: tuple, u: pd.DataFrame) -> pd.DataFrame:
        exp, arm = int(key[0]), str(key[1])
        sums = poisson_block_sums(u[stats].to_numpy(float), u.user_id.to_numpy(np.int64), seed,
                                  len(ARM_CODE) * exp + ARM_CODE[arm], reps)
        out = pd.DataFrame(sums, columns=[f"s_{s}" for s in stats])
        out.insert(0, "rep", np.arange(reps, dtype=np.int32))
        out.insert(0, "arm", arm)
        out.insert(0, "experiment_id", exp)
        return out

    parts = b.groupBy("experiment_id", "arm", "block").applyInPandas(fn, schema)
    return parts.groupBy("experiment_id", "arm", "rep").agg(*[F.sum(f"s_{s}").alias(f"s_{s}") for s in stats])


def by_arm(sums: DataFrame, stats: list[str]) -> DataFrame:
    """One row per (experiment, rep) with ``<stat>_c`` and ``<stat>_t`` columns."""
    cols = []
    for s in stats:
        for arm, suffix in (("control", "c"), ("test", "t")):
            cols.append(F.max(F.when(F.col("arm") == arm, F.col(f"s_{s}"))).alias(f"{s}_{suffix}"))
    return sums.groupBy("experiment_id", "rep").agg(*cols)


def quantile_of_sorted(arr: str, q) -> Column:
    """Linear-interpolated quantile of a sorted array column at level q (column or float); NULL if the array is empty."""
    qc = q if isinstance(q, Column) else F.lit(float(q))
    n = F.size(F.col(arr))
    pos = qc * (n - 1)
    lo = F.floor(pos).cast("int")
    hi = F.least(lo + 1, n - 1)
    frac = pos - lo
    a, b = F.get(arr, lo), F.get(arr, hi)
    return F.nullif(a + (b - a) * frac, F.lit(float("nan")))
