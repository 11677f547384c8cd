"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DRAWS = 1 << 30


def stratified_sample(rows: DataFrame, stratum: str, key: Column, max_rows: int, columns: list[Column]) -> list:
    """About ``max_rows`` rows of every value of ``stratum`` (all, if fewer), as driver rows.

    Rows are drawn by a hash of ``key``, so the sample does not depend on the
    partitioning. One light pass counts the strata, a second reads the drawn rows.
    """
    return sorted(drawn_rows(rows, stratum, key, max_rows).select(*columns).collect(), key=str)


def drawn_rows(rows: DataFrame, stratum: str, key: Column, max_rows: int) -> DataFrame:
    """The rows that :func:`stratified_sample` draws, not yet brought to the driver."""
    sizes = {r[stratum]: r["count"] for r in rows.groupBy(stratum).count().collect() if r[stratum] is not None}
    if not sizes:
        return rows.limit(0)
    limits = F.create_map(*[F.lit(x) for value, size in sizes.items()
                            for x in (value, min(_DRAWS, int(_DRAWS * max_rows / size)))])
    return rows.where(F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(_DRAWS)) < limits[F.col(stratum)])
