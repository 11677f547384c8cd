"""Column expressions shared by the operators. All run JVM-side inside codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH_NTZ = "1970-01-01 00:00:00"
# Times before this are load sentinels (the epoch), not real events.
SENTINEL_BEFORE = "2000-01-01 00:00:00"


def ts_ntz(value: dt.date | dt.datetime | str) -> Column:
    """A timestamp_ntz literal, foldable so that comparisons push down to Parquet."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def time_on_dates(col: str | Column, start: dt.date | None, end: dt.date | None) -> Column:
    """``col`` falls on a date from start to end inclusive, as a pushable range."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= ts_ntz(as_date(start)))
    if end is not None:
        cond = cond & (c < ts_ntz(as_date(end) + dt.timedelta(days=1)))
    return cond


def floor_time(col: str | Column, minutes: int) -> Column:
    """Start of the ``minutes``-long slot holding a timestamp_ntz, computed in NTZ."""
    c = F.col(col) if isinstance(col, str) else col
    secs = F.timestamp_diff("SECOND", ts_ntz(EPOCH_NTZ), c)
    step = minutes * 60
    return F.timestamp_add("SECOND", F.floor(secs / step) * step, ts_ntz(EPOCH_NTZ))


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def gender_label(col: str | Column = "gender") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 1, "female").when(c == 0, "male").otherwise("unknown")


def age_band(col: str | Column = "age") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.isNull(), "unknown")
            .when(c < 25, "<25")
            .when(c <= 40, "25-40")
            .when(c <= 55, "41-55")
            .otherwise("56+"))


def safe_ratio(num: Column | str, den: Column | str, zero_value: float | None = None) -> Column:
    """num / den as double; NULL (or ``zero_value``) when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    ratio = F.try_divide(n.cast("double"), d.cast("double"))
    return ratio if zero_value is None else F.coalesce(ratio, F.lit(float(zero_value)))


def week_status(date_col: str | Column, as_of: dt.date) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.when(c >= F.lit(as_of - dt.timedelta(days=6)), "current").otherwise("previous")


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date") -> DataFrame:
    """One row per date from start to end inclusive; its size is bounded by the range."""
    days = (as_date(end) - as_date(start)).days + 1
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(as_date(start)), F.col("id").cast("int")).alias(name))


def md5_bucket(text: Column, n: int | Column) -> Column:
    """The whole 128-bit MD5 of ``text`` read as an unsigned big-endian integer, modulo n.

    The digest is folded in four 32-bit limbs, ``r = (r * 2^32 + limb) mod n``,
    which stays inside a signed long for any n below 2^31.
    """
    digest = F.md5(text)
    modulus = n if isinstance(n, Column) else F.lit(int(n))
    modulus = modulus.cast("long")
    rem = F.lit(0).cast("long")
    for i in range(4):
        limb = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        rem = F.pmod(rem * F.lit(4294967296) + limb, modulus)
    return rem.cast("int")


def null_safe_text(col: str | Column) -> Column:
    """A value as text with NULL written as 'NULL'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def array_median(values: str | Column) -> Column:
    """Median of an array without NULLs; NULL for an empty one."""
    ordered = F.array_sort(values)
    size = F.size(ordered)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2
