"""Writing tables: date-partitioned Parquet with dynamic partition overwrite.

Overwriting only the partitions present in the written DataFrame makes a
rerun of a day (or of a chunk of days) replace exactly what it wrote before,
so retried loads never duplicate facts. Nothing else is ever removed: an
unpartitioned output refuses to write over an existing path, so such outputs
go to a new folder per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def dealt_by_date(rows: DataFrame, key: str) -> DataFrame:
    """Deal ``rows`` out in ranges of date and ``key``, each range to one task.

    What is then grouped by date and ``key`` needs no further shuffle, and a task
    holds few dates, so that it can write them as they are (``write_table`` with
    ``dealt``). Rows cross the network once, which for narrow rows is less than
    sending partial sums, groups and finished tables in turn.
    """
    return rows.repartitionByRange("date", key)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), dealt: bool = False) -> None:
    """Write ``df`` as Parquet. With ``partition_by`` only the partitions present in
    ``df`` are replaced; without it the path must not exist yet. Rows are sorted
    within each written file by ``sort_by``. ``dealt`` says that each task already
    holds few partitions, so that the rows stay where they are."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    out = df
    if partition_by and not dealt:
        # Rebalance by the partition columns: AQE packs each partition value into
        # advisory-sized tasks (splitting big dates, merging small ones), so each
        # date gets a few right-sized files instead of one per shuffle task.
        out = out.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("overwrite" if partition_by else "errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table in ``path``; no rows where none have been written yet."""
    try:
        return read_back(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                   sort_by: Sequence[str] = ()) -> DataFrame:
    """Write, then return the written table with the input's column order."""
    write_table(df, path, partition_by, sort_by)
    back = read_back(df.sparkSession, path)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in df.dtypes])


def content(columns: Sequence[str]) -> list[Column]:
    """Aggregates that tell whether two tables hold the same rows in any order: their number and a checksum."""
    hashes = F.xxhash64(*columns).cast("decimal(20,0)")
    return [F.count("*").alias("rows"), F.coalesce(F.sum(hashes), F.lit(0)).cast("decimal(38,0)").alias("checksum")]


def verify_copy(spark: SparkSession, path: str, schema: StructType, partition_by: str, expected: dict) -> DataFrame:
    """(partition value, rows) of the table in ``path``; raises unless its content equals ``expected``.

    The checksum covers every column, the partition's too, so a changed value
    fails the copy like a lost row does.
    """
    found = read_back(spark, path, schema).groupBy(partition_by).agg(*content(schema.names)).collect()
    got = {"rows": sum(r["rows"] for r in found), "checksum": sum(r["checksum"] for r in found)}
    if got != expected:
        raise RuntimeError(f"copy to {path} differs from its source: {got} instead of {expected}")
    counts = StructType([schema[partition_by], StructField("rows", LongType())])
    return spark.createDataFrame([(r[partition_by], r["rows"]) for r in found], counts)


def copy_table(df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str]) -> DataFrame:
    """Copy ``df`` into a table partitioned by ``partition_by`` and sorted by
    ``sort_by`` within files, then verify the content of the copy.

    A range repartition on (partition, sort keys) lets one large day spread over
    many tasks while every file stays sorted, instead of one task per day;
    adaptive execution sizes the tasks. Rows are counted and hashed while they
    are written, so that the source isn't read again for it.
    Returns (partition value, rows) counts of the written table.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(F.col(partition_by).asc_nulls_first(), *[F.col(c) for c in sort_by])
    ordered = ordered.sortWithinPartitions(partition_by, *sort_by)
    written = Observation()
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ordered.observe(written, *content(df.columns)).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    return verify_copy(spark, path, df.schema, partition_by, written.get)


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as one UTF-8 CSV file with a header, ordered by ``order_by``.

    Meant for report-sized results (an attachment): the rows pass through one
    task to make a single file. ``path`` must not exist yet. Returns the rows
    read back under ``df``'s schema.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.coalesce(1).write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path))
    back = df.sparkSession.read.schema(df.schema).option("header", True).csv(path)
    return back.orderBy(*order_by) if order_by else back
