"""Near-duplicate detection with ProbMinHash signatures, banding and verification.

Every shingle of five words sends arrivals of a Poisson process to randomly
chosen registers; a register keeps its earliest arrival. A shingle's rate is its
weight, which grows with its length in letters, so that runs of tiny words count
less. Two texts agree in a register with their probability Jaccard similarity.
Arrivals later than the last register's are never drawn.

Texts that agree in a whole band of registers are candidates. In each bucket all
texts are compared with its two most connected members instead of with each
other, and a comparison counts the shingles themselves. Classes are the
connected components of the verified links.

Buckets that still hold several classes are searched again by the rarest
shingles of their texts. Two texts that are similar enough must have one of them
in common, so that no pair across classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from feedpulse.llm.components import connected_components
from feedpulse.llm.hashing import Shingles, distinct_per_text, hash_shingles, hash_words, mix
from feedpulse.llm.scratch import Scratch
from feedpulse.llm.tables import corpus_table, sliced, text_array, with_small_batches

SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 6
REGISTERS = BANDS * BAND_ROWS
#: Size of the bitmap that marks the texts to compare: 8 MB.
MARKED_BITS = 1 << 26
#: Counters of the texts that hold a shingle; shingles with the same upper bits share one.
COUNTER_BITS = 20
_SPREAD = np.uint64(0xFFFFFFFF)


def shingle_weights(letters: np.ndarray) -> np.ndarray:
    """From 0.75 for a shingle of tiny words to 1.25 for one of 40 letters or more."""
    return 0.75 + np.minimum(letters, 40) / 80


def signatures(shingles: Shingles, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """The shingle hash that arrives first in each register of every text; texts without words keep zeros."""
    first = np.full(texts * registers, np.inf)
    owner = np.zeros(texts * registers, dtype=np.uint64)
    hashes, owners = shingles.hashes, shingles.owners
    rates = shingle_weights(shingles.letters)
    times = np.zeros(len(hashes))
    turn = 0
    while len(hashes):
        drawn = mix(hashes, 16 + turn)
        times = times - np.log(((drawn >> np.uint64(32)).astype(np.float64) + 0.5) / 2.0 ** 32) / rates
        if turn:
            live = times < last[owners]
            hashes, owners, rates, times, drawn = hashes[live], owners[live], rates[live], times[live], drawn[live]
        slots = owners * registers + (((drawn & _SPREAD) * np.uint64(registers)) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(first, slots, times)
        won = times == first[slots]
        owner[slots[won]] = hashes[won]
        last = first.reshape(texts, registers).max(axis=1)
        turn += 1
    return owner.reshape(texts, registers)


def band_keys(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash per text and band of ``rows`` registers."""
    texts, registers = signature.shape
    grouped = signature.reshape(texts, registers // rows, rows)
    keys = np.zeros(grouped.shape[:2], dtype=np.uint64)
    for row in range(rows):
        keys = mix(keys ^ grouped[:, :, row], row)
    return mix(keys + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text", 1 << 20):
        shingles = hash_shingles(hash_words(text_array(batch.column("text"))))
        used = np.bincount(shingles.owners, minlength=batch.num_rows) > 0
        keys = band_keys(signatures(shingles, batch.num_rows))[used]
        ends = np.concatenate(([0], np.cumsum(used * keys.shape[1]))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))], names=["node", "bands"])


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Similarity of two sorted sets of shingle hashes."""
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / max(1, len(left) + len(right) - common)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hub, hub_set = None, None
    for batch in batches:
        kept = []
        for row, (b, text, other) in enumerate(zip(batch.column("b"), batch.column("a_text"), batch.column("b_text"))):
            if b.as_py() != hub:
                hub, hub_set = b.as_py(), _shingle_set(other)
            kept.append(jaccard(_shingle_set(text), hub_set) >= SIMILARITY)
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _shingle_set(text: pa.Scalar) -> np.ndarray:
    return np.unique(hash_shingles(hash_words(text_array(pa.array([text.as_py()], pa.string())))).hashes)


def shared_bands(signed: DataFrame) -> DataFrame:
    """Texts by band bucket (node, band, size), without buckets of one text."""
    rows = signed.select("node", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes, "band")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts in a common band bucket, where one is among the bucket's two hubs.

    Hubs are the bucket's members that meet the most texts over all bands: of a
    family of edited copies, those closest to the original.
    """
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    ranked = shared.join(met, "node").select("band", F.struct("met", "node").alias("member"))
    first = ranked.groupBy("band").agg(F.max("member").alias("hub"))
    second = ranked.join(first, "band").where("member <> hub").groupBy("band").agg(F.max("member").alias("next"))
    hubs = first.join(second, "band").select("band", F.explode(F.array("hub.node", "next.node")).alias("b"))
    pairs = shared.select("band", F.col("node").alias("a")).join(hubs, "band").where("a <> b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def unsettled_texts(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts (node, root) of the buckets in which two hubs leave pairs of different classes uncompared."""
    placed = shared.where("size > 3").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return placed.join(mixed.select("band"), "band").select("node", "root").distinct()


def _distinct_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a batch's texts, their owners and their counters."""
    shingles = hash_shingles(hash_words(text_array(batch.column("text"))))
    first = distinct_per_text(shingles.hashes, shingles.owners)
    hashes = shingles.hashes[first]
    return hashes, shingles.owners[first], (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in sliced(batches, "text"):
        texts += np.bincount(_distinct_shingles(batch)[2], minlength=len(texts))
    used = np.flatnonzero(texts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(texts[used])], names=["counter", "texts"])


def rare_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of every text (node, root, text): all that it can share first with a similar text.

    ``rest`` is how many of the text's ``size`` shingles are not rarer. In the order
    from rare to frequent, the first common shingle of two similar texts lies in the
    first fifth of both, and in the first ninth of the smaller one (``early``).
    """
    found = texts.select("text").mapInArrow(_counted, "counter bigint, texts bigint")
    found = found.groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    counts[found["counter"].to_numpy()] = found["texts"].to_numpy()
    frequency = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            hashes, owners, counters = _distinct_shingles(batch)
            order = np.lexsort((hashes, frequency.value[counters], owners))
            sizes = np.bincount(owners, minlength=batch.num_rows)
            before = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            size = sizes[owners]
            early = before <= size * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6
            kept = np.flatnonzero(before <= size * (1 - SIMILARITY) + 1e-6)
            at = pa.array(owners[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[order][kept].view(np.int64)), batch.column("node").take(at), batch.column("root").take(at),
                 pa.array(size[kept]), pa.array((size - before)[kept]), pa.array(early[kept])],
                names=["shingle", "node", "root", "size", "rest", "early"])

    return texts.select("node", "root", "text").mapInArrow(
        rarest, "shingle bigint, node binary, root binary, size bigint, rest bigint, early boolean")


def pairs_across_classes(rare: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts of different classes that can be similar by their rarest shingles; no similar pair is missing."""
    classes = rare.groupBy("shingle", "root").agg(F.count("*").alias("texts"))
    largest = classes.groupBy("shingle").agg(F.max(F.struct("texts", "root")).alias("largest"), F.count("*").alias("classes"))
    rows = rare.join(largest.where("classes > 1"), "shingle").withColumn("minor", F.col("root") != F.col("largest.root"))
    left, right = rows.alias("l"), rows.alias("r")
    close = (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.root") != F.col("r.root")) & (
        F.least("l.rest", "r.rest") >= (F.col("l.size") + F.col("r.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)
    # Texts of a bucket's largest class meet those of the others only, not each other.
    met = left.where("early and minor").join(right, close).select("l.node", F.col("r.node").alias("other")).union(
        left.where("early and not minor").join(right.where("minor"), close).select("l.node", F.col("r.node").alias("other")))
    return met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def verified_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts share enough shingles."""
    joined = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
              .join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b"))
    return joined.select("a", "b", "a_text", "b_text").mapInArrow(_verified, "a binary, b binary")


def _possibly_in(place: Column, places: DataFrame) -> Column:
    """Whether a hash is among the hashes ``places.place``; few others pass.

    The hashes are noted in a bitmap of fixed size, so that texts which need no
    exact join drop out before its shuffle.
    """
    spot = F.pmod("place", F.lit(MARKED_BITS)) + 1
    parts = places.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect()
    bits = np.zeros(MARKED_BITS // 8, dtype=np.uint8)
    for row in parts:
        start = (row["part"] - 1) * len(row["bits"])
        bits[start:start + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = places.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf(BooleanType())
    def marked(spots: pa.Array) -> pa.Array:
        at = spots.to_numpy()
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return marked(F.pmod(place, F.lit(MARKED_BITS)))


def _node(text: str) -> Column:
    return F.unhex(F.md5(F.col(text)))


def _placed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Every distinct (key, node) with its number of rows and the root node of its class."""
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = with_small_batches(docs).select(F.col(key).alias("key"), _node(text).alias("node"), F.col(text).alias("text"))
    members = scratch.keep(texts.groupBy("node", "key").agg(F.count("*").alias("rows")), "members")
    texts = texts.where("text is not null").select("node", "text")
    signed = scratch.keep(texts.mapInArrow(_signed, "node binary, bands array<bigint>")
                          .where("size(bands) > 0").dropDuplicates(["node"]), "signed")
    shared = scratch.keep(shared_bands(signed), "shared-bands")
    pairs = scratch.keep(candidate_pairs(shared), "pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    near = texts.where(_possibly_in(F.xxhash64("node"), asked.select(F.xxhash64("node").alias("place"))))
    suspects = scratch.keep(near.join(asked, "node").dropDuplicates(["node"]), "suspects")
    roots = connected_components(scratch.keep(verified_links(pairs, suspects), "links"), scratch)
    unsettled = scratch.keep(suspects.join(unsettled_texts(shared, roots), "node"), "unsettled")
    across = pairs_across_classes(scratch.keep(rare_shingles(unsettled), "rare-shingles")).join(pairs, ["a", "b"], "left_anti")
    more = scratch.keep(verified_links(scratch.keep(across, "pairs-across"), unsettled), "links-across")
    if not more.isEmpty():
        known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        roots = connected_components(known.union(more), Scratch(docs.sparkSession, "near-duplicates"))
    return scratch.keep(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``class_id`` (the smallest key of its class) and ``class_size``.

    Equal texts are in one class, and so are texts that share 0.8 or more of their
    five-word shingles, directly or through others. Texts without a word are
    alike only if equal; a null text is in a class of its own. Repeated rows stay.
    """
    placed = _placed(docs, text, key)
    classes = placed.where("root is not null").groupBy("root").agg(
        F.min("key").alias("class_id"), F.sum("rows").alias("class_size"))
    found = placed.join(classes, "root", "left").select(
        "key", F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), "rows")
    return found.select(F.col("key").alias(key), "class_id", "class_size",
                        F.explode(F.array_repeat(F.lit(True), F.col("rows").cast("int")))).drop("col")


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of every class, that with the smallest key, with all its columns; null texts stay.

    Of repeated rows one stays.
    """
    placed = _placed(docs, text, key).where("node is not null")
    first = F.struct(F.col("key").isNull().alias("keyless"), "key", "node")
    kept = placed.groupBy("root").agg(F.min(first).alias("first")).select("first.key", "first.node")
    same = F.xxhash64("key", "node")
    sole = placed.where("rows = 1").select("key", "node").join(kept.withColumn("stays", F.lit(True)), ["key", "node"], "left")
    # All rows but those that certainly stay are brought together with the kept ones.
    unsure = sole.where("stays is null").select(same.alias("place")).union(placed.where("rows > 1").select(same.alias("place")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("key"), _node(text).alias("node"))
    asked = _possibly_in(same, unsure)
    stay = rows.where(F.col("node").isNull() | ~asked).select("row.*")
    kept = kept.select(F.col("key").alias("kept_key"), F.col("node").alias("kept_node"))
    chosen = rows.where(F.col("node").isNotNull() & asked).join(
        kept, F.col("key").eqNullSafe(F.col("kept_key")) & (F.col("node") == F.col("kept_node")))
    return stay.unionByName(chosen.dropDuplicates(["key", "node"]).select("row.*"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(corpus_table(spark, sf_dir, "documents"))
