"""Numbering rows in sorted order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.scratch import Scratch

_ROW_BITS = 33


def numbered(rows: DataFrame, order: list[str], scratch: Scratch, name: str, number: str = "number") -> DataFrame:
    """Add each row's place, from 0, in the order of all rows by ``order`` (nulls first).

    Rows are dealt into ranges and sorted there; the sizes of the ranges, one row
    for each shuffle partition, give the ranges' first numbers. Equal rows take
    neighbouring numbers; give a unique last column to ``order`` where their ranges
    could grow too large.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = scratch.keep(dealt.withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", _ROW_BITS)
    sizes = dealt.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part")) - F.col("count")
    firsts = F.broadcast(sizes.select("_part", before.alias("_first")))
    place = F.col("_first") + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return dealt.withColumn("_part", part).join(firsts, "_part").withColumn(number, place).drop("_part", "_place", "_first")
