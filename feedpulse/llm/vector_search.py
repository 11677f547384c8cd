"""Exact top-k search by inner product over sparse integer vectors.

Rows and queries are dealt into blocks of bounded size, and every query block
meets every row block once. Inside a pair of blocks the rows are inverted into
postings per component; each query adds its weighted postings into a dense score
array (term at a time), from which its best rows are selected. The selections of
all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import corpus_table

ROW_BLOCK = 8192
QUERY_BLOCK = 1024


def quantized(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component as integers; null for vectors with null or non-finite components."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    doubles = vector.cast("array<double>")
    return F.when(F.forall(doubles, lambda x: F.coalesce(usable(x), F.lit(False))),
                  F.transform(doubles, lambda x: F.floor(x * scale).cast("long")))


def _terms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, component and weight of every non-zero component."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = values != 0
    return rows[held], places[held], values[held]


def best_rows(query_ids: np.ndarray, queries: pa.Array, row_ids: np.ndarray, rows: pa.Array, k: int):
    """The k best rows of every query in one pair of blocks: query ids, row ids and scores."""
    owners, places, weights = _terms(rows)
    order = np.argsort(places, kind="stable")
    owners, places, weights = owners[order], places[order], weights[order]
    bounds = np.searchsorted(places, np.arange((places[-1] if len(places) else -1) + 2))
    asked, terms, amounts = _terms(queries)
    starts = np.searchsorted(asked, np.arange(len(query_ids) + 1))
    out = []
    for query, name in enumerate(query_ids):
        scores = np.zeros(len(row_ids), dtype=np.int64)
        for term, amount in zip(terms[starts[query]:starts[query + 1]], amounts[starts[query]:starts[query + 1]]):
            if term + 1 < len(bounds):
                low, high = bounds[term], bounds[term + 1]
                scores[owners[low:high]] += amount * weights[low:high]
        others = np.flatnonzero(row_ids != name)
        if len(others) > k:
            own = scores[others]
            cut = np.partition(own, len(own) - k)[len(own) - k]
            others = others[own >= cut]
        best = others[np.lexsort((row_ids[others], -scores[others]))][:k]
        out.append((np.full(len(best), name), row_ids[best], scores[best]))
    return [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each query's ``k`` rows of highest integer inner product: query_id, rank from 1, the row's key and score.

    ``vector`` is an array of integers; missing trailing components are zero.
    Rows are told apart by their key, which a query does not return for itself;
    ties go to the smaller key, and repeated rows count once. Rows with null key
    or vector take no part. Sums must fit into 64 bits.
    """
    def usable(frame: DataFrame) -> DataFrame:
        frame = frame.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
        return frame.dropna().dropDuplicates(["id"])

    rows, queries = usable(rows), usable(queries)
    row_blocks = max(1, -(-rows.count() // ROW_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int, asked: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        return frame.select("id", "vector", F.lit(asked).alias("asked"), block.alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    both = dealt(rows, "row_block", row_blocks, "query_block", query_blocks, False).unionByName(
        dealt(queries, "query_block", query_blocks, "row_block", row_blocks, True))

    def search(table: pa.Table) -> pa.Table:
        asked = table.column("asked").to_numpy()
        ids = table.column("id").to_numpy()
        found = best_rows(ids[asked], table.column("vector").filter(pa.array(asked)),
                          ids[~asked], table.column("vector").filter(pa.array(~asked)), k)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    found = both.groupBy("row_block", "query_block").applyInArrow(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding, by integer inner product over all rows."""
    rows = corpus_table(spark, sf_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(rows, rows.where("vec_id % 100 = 0"))
