"""Reading corpus tables and slicing Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Rows that Spark hands to a Python worker at once; texts can be long.
BATCH_ROWS = 500
# Text handled at once inside a task; longer single texts are taken alone.
SLICE_BYTES = 1 << 20


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The table ``<sf_dir>/<name>.parquet`` (one file or a folder of part files)."""
    return with_small_batches(spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet"))


def with_small_batches(rows: DataFrame) -> DataFrame:
    """The same rows, after limiting how many of them Python workers hold at once in this session."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return rows


def text_array(column: pa.Array) -> pa.Array:
    """A contiguous large-string array with nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def sliced(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``column`` stay near ``max_bytes`` per slice; no row is lost."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
    # Workers live on between tasks; what they no longer use goes back to the machine.
    pa.default_memory_pool().release_unused()
