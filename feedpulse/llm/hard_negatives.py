"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Candidates lie in blocks of 256 rows along a Hilbert curve, label by label, so that
near vectors share blocks. Every block keeps a zone map, the smallest and largest
value of each dimension. Interval arithmetic over it bounds the scores that an
anchor can reach in the block, and an anchor reads only blocks that can hold one of
its positives, or a score inside one of its windows. 64 blocks share a folder;
Spark leaves folders without a wanted block unread.

Anchors come in batches of bounded size that every task holds, so candidate rows are
scanned where they lie. Each task keeps only the best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.ordering import numbered
from feedpulse.llm.scratch import Scratch

BLOCK_ROWS = 256
SHELF_BLOCKS = 64
ANCHOR_BATCH = 16384
# Components of all anchors of a batch, which every task holds.
_BATCH_COMPONENTS = 1 << 22
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
_NOTHING = -(1 << 62)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of points (one row each) with ``bits`` bits per dimension.

    Turns and mirrors the cube at every scale (from coarse to fine), then reads the
    Gray code of the result bit by bit.
    """
    axes = [column.astype(np.uint64) for column in points.T]
    one, zero = np.uint64(1), np.uint64(0)
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for i, axis in enumerate(axes):
            mirrored = (axis >> np.uint64(bit)) & one == one
            swapped = np.where(mirrored, zero, (axes[0] ^ axis) & below)
            axes[i] = axes[i] ^ swapped
            axes[0] = axes[0] ^ np.where(mirrored, below, swapped)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint64(bit)) & one == one, np.uint64((1 << bit) - 1), zero)
    out = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            out = out << one | ((axis ^ turn) >> np.uint64(bit)) & one
    return out.view(np.int64)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing trailing components are zero."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``left`` with all of ``right``, by floating point where that is exact."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    if bound < 2 ** 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` of every row by falling score, then id."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :count]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


@dataclass
class Wanted:
    """What a batch of anchors looks for: for each of its windows the ``count`` best rows with scores from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    low: np.ndarray
    high: np.ndarray
    count: int
    only_block: np.ndarray | None = None

    def blocks(self, block: int, labels: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every anchor and window whether the block can hold a match, and the highest score that it can hold."""
        above, below = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        ends = np.stack((lows, highs))
        rising, falling = _products(above, ends), _products(below, ends)
        least, most = rising[:, 0] + falling[:, 1], rising[:, 1] + falling[:, 0]
        held = (labels[0] <= self.labels) & (self.labels <= labels[1])
        fits = held if self.same_label else ~(held & (labels[0] == labels[1]))
        if self.only_block is not None:
            fits = fits & (self.only_block == block)
        return fits[:, None] & (most[:, None] >= self.low) & (least[:, None] <= self.high) & (self.low <= self.high), most


def _zones(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    lows, highs = _matrix(batch.column("lows"), width), _matrix(batch.column("highs"), width)
    labels = np.stack((batch.column("low_label").to_numpy(), batch.column("high_label").to_numpy()), axis=1)
    yield from zip(batch.column("block").to_pylist(), labels, lows, highs)


def _search(blocks: DataFrame, wanted: Wanted, width: int) -> DataFrame:
    """The best rows for every anchor and window: anchor and slot (places in the batch), id and score."""
    shared = blocks.sparkSession.sparkContext.broadcast(wanted)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readers = [int(shared.value.blocks(*zone)[0].any(axis=1).sum()) for zone in _zones(batch, width)]
            yield pa.RecordBatch.from_pydict({"shelf": batch.column("shelf"), "block": batch.column("block"),
                                              "readers": pa.array(readers, pa.int64())})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        shape = (*asked.low.shape, asked.count)
        scores, ids = np.full(shape, _NOTHING, np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            for place, zone in enumerate(_zones(batch, width)):
                fits, most = asked.blocks(*zone)
                own = np.flatnonzero((fits & (most[:, None] >= scores[..., -1])).any(axis=1))
                if not len(own):
                    continue
                row_ids = np.asarray(batch.column("ids")[place].values)
                labels = np.asarray(batch.column("labels")[place].values)
                rows = np.asarray(batch.column("vectors")[place].values).reshape(len(row_ids), width)
                found = _products(asked.vectors[own], rows)
                same = asked.labels[own, None] == labels
                found[(same != asked.same_label) | (asked.ids[own, None] == row_ids)] = _NOTHING
                # Rows lie by id, so a stable sort breaks ties by it.
                order = np.argsort(-found, axis=1, kind="stable")
                found = np.take_along_axis(found, order, 1)
                first = (found[:, None, :] > asked.high[own][:, :, None]).sum(axis=-1)
                take = first[..., None] + np.arange(asked.count)
                inside = np.minimum(take, len(row_ids) - 1)
                new = np.take_along_axis(found[:, None, :], inside, -1)
                new[(take >= len(row_ids)) | (new < asked.low[own][..., None])] = _NOTHING
                new_ids = row_ids[np.take_along_axis(order[:, None, :], inside, -1)]
                scores[own], ids[own] = _best(np.concatenate((scores[own], new), -1), np.concatenate((ids[own], new_ids), -1), asked.count)
        anchor, slot, place = np.nonzero(scores > _NOTHING)
        yield pa.RecordBatch.from_pydict({"anchor": anchor, "slot": slot, "id": ids[anchor, slot, place], "score": scores[anchor, slot, place]})

    zones = blocks.select("shelf", "block", "low_label", "high_label", "lows", "highs")
    chosen = zones.mapInArrow(choose, "shelf bigint, block bigint, readers bigint").where("readers > 0")
    found = blocks.join(chosen, ["shelf", "block"]).mapInArrow(score, "anchor bigint, slot bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted.count)


def _spread(rows: DataFrame) -> list[tuple[int, float, float]]:
    """Dimension, mean and deviation of the components that vary most."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.RecordBatch.from_pydict({
                "dimension": np.arange(sizes.max(initial=0)), "total": np.bincount(places, weights=values),
                "squares": np.bincount(places, weights=values * values), "n": np.full(sizes.max(initial=0), float(len(sizes)))})

    parts = rows.select("vector").mapInArrow(sums, "dimension bigint, total double, squares double, n double")
    mean = F.sum("total") / F.sum("n")
    found = parts.groupBy("dimension").agg(mean.alias("mean"), F.sqrt(F.greatest(F.lit(0.0), F.sum("squares") / F.sum("n") - mean * mean)).alias("deviation"))
    return [tuple(x) for x in found.orderBy(F.desc("deviation"), "dimension").limit(CURVE_DIMENSIONS).collect()]


def _along_curve(rows: DataFrame, width: int) -> DataFrame:
    """Add each vector's place on a Hilbert curve through the dimensions that vary most."""
    spread = _spread(rows)
    places = np.array([x[0] for x in spread], dtype=np.int64)
    mean, deviation = (np.array([x[i] for x in spread]) for i in (1, 2))

    def curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = (_matrix(batch.column("vector"), width)[:, places] - mean) / np.maximum(deviation, 1e-9) * (1 << CURVE_BITS - 2)
            points = np.clip(np.floor(levels) + (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_index(points, CURVE_BITS))], [*batch.schema.names, "curve"])

    return rows.mapInArrow(curve, "id bigint, label bigint, vector array<bigint>, anchor boolean, curve bigint")


def _packed(width: int, block_rows: int) -> Callable[[pa.Table], pa.Table]:
    def pack(table: pa.Table) -> pa.Table:
        """The blocks of one shelf, one row each, with their zone maps."""
        out = []
        block = table.column("number").to_numpy() // block_rows
        for number in np.unique(block):
            rows = table.filter(pa.array(block == number)).sort_by("id")
            vectors, labels = _matrix(rows.column("vector"), width), rows.column("label").to_numpy()
            out.append({"shelf": int(number) // SHELF_BLOCKS, "block": int(number), "low_label": int(labels.min()), "high_label": int(labels.max()),
                        "lows": vectors.min(axis=0), "highs": vectors.max(axis=0), "ids": rows.column("id").to_numpy(),
                        "labels": labels, "vectors": vectors.ravel()})
        many = pa.list_(pa.int64())
        kinds = dict.fromkeys(("shelf", "block", "low_label", "high_label"), pa.int64()) | dict.fromkeys(("lows", "highs", "ids", "labels", "vectors"), many)
        return pa.Table.from_pylist(out, pa.schema(kinds.items()))
    return pack


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "vector",
                   positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
                   block_rows: int = BLOCK_ROWS, anchor_batch: int = ANCHOR_BATCH) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels in a window below the positive.

    ``vector`` is an array of integers (missing trailing components are zero), and a
    score is the inner product. Positives are the ``positives`` best other rows of the
    anchor's label. A negative's score lies between the given percentages of the
    positive's. Ties go to the smaller key. Returns anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score; anchors without a positive or
    a match give no rows, and neither do positives that score below zero. Rows with a
    null key, label or vector take no part; of rows with one key the one with the
    smallest label and vector counts. Sums must fit into 62 bits.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    rows = rows.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                       F.col(vector).cast("array<bigint>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.dropna().groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = scratch.keep(rows, "rows")
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    placed = numbered(_along_curve(rows, width), ["label", "curve", "id"], scratch, "curve")
    blocks = placed.groupBy(F.floor(F.col("number") / (block_rows * SHELF_BLOCKS)).alias("of")).applyInArrow(
        _packed(width, block_rows), "shelf bigint, block bigint, low_label bigint, high_label bigint, lows array<bigint>, highs array<bigint>, "
        "ids array<bigint>, labels array<bigint>, vectors array<bigint>")
    blocks = scratch.keep(blocks, "blocks", folders=("shelf",))

    asked = numbered(placed.where("anchor").select("id", "label", "vector", F.col("number").alias("place")), ["place"], scratch, "anchors")
    size = max(1, min(anchor_batch, _BATCH_COMPONENTS // width))
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    parts = [scratch.keep(spark.createDataFrame([], schema), "found")]
    for start in range(0, asked.count(), size):
        batch = asked.where(F.col("number").between(start, start + size - 1)).orderBy("number").toArrow()
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        vectors, home = _matrix(batch.column("vector"), width), batch.column("place").to_numpy() // block_rows
        any_low, any_high = np.full((len(ids), 1), _NOTHING + 1), np.full((len(ids), 1), 1 << 62)

        def best_positives(low: np.ndarray, only: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
            """Scores and ids of the best rows of each anchor's label, from one bounded batch."""
            found = _search(blocks, Wanted(ids, labels, vectors, True, low, any_high, positives, only), width).toArrow()
            scores, names = np.full((len(ids), positives), _NOTHING), np.zeros((len(ids), positives), np.int64)
            at = found.column("anchor").to_numpy(), found.column("rank").to_numpy() - 1
            scores[at], names[at] = found.column("score").to_numpy(), found.column("id").to_numpy()
            return scores, names

        # The anchor's own block tells how well a row must score at least.
        near, _ = best_positives(any_low, home)
        scores, names = best_positives(np.maximum(near[:, -1:], any_low), None)
        held = scores > _NOTHING
        low = np.where(held, -(-scores * least_percent // 100), 1)
        high = np.where(held, scores * most_percent // 100, 0)
        found = _search(blocks, Wanted(ids, labels, vectors, False, low, high, negatives), width)
        at = np.nonzero(held)
        pairs = spark.createDataFrame(pa.table({"anchor": at[0], "slot": at[1], "anchor_id": ids[at[0]], "positive_id": names[at],
                                                "positive_score": scores[at]}))
        part = found.join(pairs, ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        parts.append(scratch.keep(part, f"found-{start}"))
    return spark.read.schema(schema).parquet(*[path for part in parts for path in part.inputFiles()])
