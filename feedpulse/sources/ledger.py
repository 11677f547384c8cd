"""Ledger of a warehouse: which state of the logs each stored date was built from.

A date's mark holds the number of its log rows and a checksum that does not depend
on their order, for both logs. A date is due when its mark differs from the one
recorded with its facts, so late, changed and removed rows all bring their own
dates back, and nothing else is built again.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedpulse.functions.columns import SENTINEL_BEFORE, time_on_dates, ts_ntz
from feedpulse.sources.logs import is_valid_feed, is_valid_message

SCHEMA = "date date, version bigint, mark string, table_name string, rows bigint"


class Mark(NamedTuple):
    """The state of a date's log rows, and which logs have valid rows then."""

    text: str = ""
    valid: frozenset[str] = frozenset()


class Entry(NamedTuple):
    """What is stored of a date: the load that wrote it, the mark of its log rows and the rows of each table."""

    version: int
    mark: str
    rows: dict[str, int]


def undated() -> F.Column:
    """Rows without a usable time, which belong to no date."""
    return F.col("time").isNull() | (F.col("time") < ts_ntz(SENTINEL_BEFORE))


def log_marks(feed: DataFrame, messages: DataFrame, start: dt.date, end: dt.date) -> dict[dt.date | None, Mark]:
    """The mark of every date with rows from ``start`` to ``end``, and of undated rows under None.

    Reads both logs once and shuffles a row per date and task.
    """
    found: dict[dt.date | None, Mark] = {}
    for name, log, valid in (("feed", feed, is_valid_feed()), ("messages", messages, is_valid_message())):
        rows = log.where(undated() | time_on_dates("time", start, end))
        sums = rows.groupBy(F.when(~undated(), F.to_date("time")).alias("date")).agg(
            F.count("*").alias("rows"), F.sum(F.xxhash64(*log.columns).cast("decimal(20,0)")).alias("checksum"),
            F.bool_or(valid).alias("valid"))
        for row in sums.collect():
            text, logs = found.get(row["date"], Mark())
            found[row["date"]] = Mark(f"{text}{name} {row['rows']} {row['checksum']}; ", logs | {name} if row["valid"] else logs)
    return found


class Ledger:
    """Entries of the warehouse in ``base``; every load appends its own, and the latest of a date counts."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base, self.path = spark, base, f"{base}/_ledger"

    def entries(self) -> dict[dt.date | None, Entry]:
        """The latest entry of every date (a few rows for each date)."""
        try:
            rows = self.spark.read.schema(SCHEMA).parquet(self.path).collect()
        except AnalysisException:
            return {}
        out: dict[dt.date | None, Entry] = {}
        for row in sorted(rows, key=lambda r: r["version"]):
            if row["date"] not in out or out[row["date"]].version < row["version"]:
                out[row["date"]] = Entry(row["version"], row["mark"], {})
            if row["table_name"] is not None:
                out[row["date"]].rows[row["table_name"]] = row["rows"]
        return out

    def record(self, marks: dict[dt.date | None, Mark], counts: list[tuple[dt.date, str, int]]) -> None:
        """Add the entries of dates whose facts have been written; ``counts`` has date, table and rows."""
        version = 1 + max((e.version for e in self.entries().values()), default=0)
        rows = [(date, version, mark.text, None, None) for date, mark in marks.items()]
        rows += [(date, version, marks[date].text, name, n) for date, name, n in counts]
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def table(self, name: str, schema: StructType, start: dt.date, end: dt.date) -> DataFrame:
        """Stored rows of one table from ``start`` to ``end``, without dates that have lost all their log rows since."""
        entries = {d: e for d, e in self.entries().items() if d is not None and start <= d <= end}
        emptied = [d for d, e in entries.items() if name not in e.rows]
        if len(emptied) == len(entries):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.base}/{name}").where(F.col("date").between(start, end))
        return rows.where(~F.col("date").isin(emptied)) if emptied else rows
