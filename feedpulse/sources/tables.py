"""Reading the tables of one warehouse root with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` under its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class Tables:
    """Lazily opened tables of one root folder (nothing is read until used)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def stored_columns(self, name: str) -> list[str]:
        """Columns that the stored file has, whatever its declared schema says."""
        return self.spark.read.parquet(f"{self.root}/{name}.parquet").columns

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("feed_actions")

    @cached_property
    def messages(self) -> DataFrame:
        return self.table("message_actions")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("user_snapshots")

    @cached_property
    def experiments(self) -> DataFrame:
        return self.table("experiments")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("calendar_events")

    @cached_property
    def alert_rules(self) -> DataFrame:
        return self.table("alert_rules")

    @cached_property
    def model_configs(self) -> DataFrame:
        return self.table("model_configs")
