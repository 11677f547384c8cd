"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import run_dir


class Scratch:
    """Tables of one run of a job, written under ``spark.checkpoint.dir``.

    A written table cuts the lineage: what reads it does not repeat the steps
    before it, and a lost executor costs only its own tasks.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)

    def keep(self, rows: DataFrame, name: str, folders: tuple[str, ...] = ()) -> DataFrame:
        """Write ``rows``, in one folder for every value of the columns ``folders`` if any, and read them back."""
        path = f"{self.folder}/{name}"
        rows.write.partitionBy(*folders).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
