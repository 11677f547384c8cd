"""Packing tokenized documents into training sequences with lexical retrieval.

Documents are cut into full sequences first. What remains of each is packed with
related remainders: shards of documents that share rare word pairs are indexed
for BM25, and each seed document's window is filled with its best unused
neighbours. The last neighbour is cut where the window ends, and its rest seeds
the next one. A shard's final window is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.hashing import mix
from feedpulse.llm.scratch import Scratch
from feedpulse.llm.tables import corpus_table, sliced, text_array, with_small_batches
from feedpulse.llm.tokens import WordTokenizer

WINDOW = 2048
END_OF_DOCUMENT = 1
VOCABULARY_FILE = "byte_bpe_50k.json"
#: Documents indexed together, and terms of a seed that are looked up.
SHARD_ROWS = 4096
QUERY_TERMS = 16
_K1, _B = 1.2, 0.75


class LexicalIndex:
    """A BM25 inverted index over arrays of 16-bit tokens, of at most 65,536 texts."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) for t in texts])
        # Narrow numbers and few copies, as a shard has millions of tokens.
        pairs = np.concatenate(texts).astype(np.uint32)
        pairs <<= 16
        pairs |= np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)
        pairs, counts = np.unique(pairs, return_counts=True)
        self.owners = pairs.astype(np.uint16)
        pairs >>= 16
        starts = np.flatnonzero(np.diff(pairs, prepend=pairs[0] + np.uint32(1)))
        self.bounds = np.append(starts, len(pairs))
        held = np.diff(self.bounds)
        rarity = np.log1p((len(texts) - held + 0.5) / (held + 0.5))
        norm = _K1 * (1 - _B + _B * sizes[self.owners] / sizes.mean())
        self.weights = np.repeat(rarity, held) * counts * (_K1 + 1) / (counts + norm)
        # Each document's heaviest terms are its query.
        places = np.repeat(np.where(held > 1, np.arange(len(held)), -1).astype(np.int32), held)
        order = np.lexsort((-self.weights, places < 0, self.owners))
        self.own_terms = places[order]
        self.own_bounds = np.searchsorted(self.owners[order], np.arange(len(texts) + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share heavy terms with the seed, best first."""
        low = self.own_bounds[seed]
        terms = self.own_terms[low:min(low + QUERY_TERMS, self.own_bounds[seed + 1])]
        parts = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms if t >= 0]
        if not parts:
            return np.zeros(0, dtype=np.int64)
        scores = np.bincount(np.concatenate([self.owners[p] for p in parts]),
                             np.concatenate([self.weights[p] for p in parts]), len(unused))
        found = np.flatnonzero((scores > 0) & unused)
        if len(found) > 64:
            found = found[np.argpartition(-scores[found], 64)[:64]]
        return found[np.lexsort((found, -scores[found]))]


def pack_shard(texts: list[np.ndarray], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of the shard once."""
    index = LexicalIndex(texts)
    unused = np.ones(len(texts), dtype=bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    filled = sequence = following = 0

    def place(text: int, start: int) -> int:
        """Put what fits of a document into the window; the position reached in it."""
        nonlocal filled, sequence
        length = min(len(texts[text]) - start, window - filled)
        pieces.append((text, start, length, sequence, filled))
        filled += length
        if filled == window:
            filled, sequence = 0, sequence + 1
        return start + length

    seed, at = 0, 0
    while True:
        unused[seed] = False
        opened = sequence
        at = place(seed, at)
        if at < len(texts[seed]):
            continue
        rest = None
        if sequence == opened:
            for text in index.neighbours(seed, unused):
                unused[text] = False
                reached = place(int(text), 0)
                if sequence > opened:
                    rest = (int(text), reached) if reached < len(texts[text]) else None
                    break
        if rest:
            seed, at = rest
            continue
        while following < len(texts) and not unused[following]:
            following += 1
        if following == len(texts):
            break
        seed, at = following, 0
    return _without_padding(pieces, sequence, filled)


def _without_padding(pieces: list, last: int, filled: int) -> list:
    """Cut the last, partly filled sequence into sequences whose lengths are powers of two."""
    kept = [p for p in pieces if p[3] < last]
    room, sequence, offset = 0, last - 1, 0
    for text, start, length, _, _ in (p for p in pieces if p[3] == last):
        while length:
            if not room:
                room, sequence, offset = 1 << (filled.bit_length() - 1), sequence + 1, 0
                filled -= room
            part = min(room, length)
            kept.append((text, start, part, sequence, offset))
            start, length, offset, room = start + part, length - part, offset + part, room - part
    return kept


def _topic(ids: np.ndarray) -> int:
    """The smallest hash of a pair of neighbouring tokens: equal for texts that share much."""
    pairs = ids[:-1].astype(np.uint64) << np.uint64(16) | ids[1:]
    return int(mix(pairs).min() >> np.uint64(1)) if len(pairs) else 0


def tokenized(docs: DataFrame, tokenizer: str, text: str, key: str, window: int = WINDOW) -> DataFrame:
    """key, n_tokens, full (ids of all full windows), rest (the ids after them) and topic; ids are 16-bit."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in sliced(batches, "text"):
            rows = []
            for ids in encoder.encode(text_array(batch.column("text"))):
                ids = np.append(np.frombuffer(ids, dtype=np.uint16), np.uint16(END_OF_DOCUMENT))
                cut = len(ids) // window * window
                rows.append((len(ids), ids[:cut].tobytes(), ids[cut:].tobytes(), _topic(ids[cut:])))
            count, full, rest, topic = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(count, pa.int64()), pa.array(full, pa.binary()), pa.array(rest, pa.binary()),
                 pa.array(topic, pa.int64())], names=["key", "n_tokens", "full", "rest", "topic"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(apply, f"key {kind}, n_tokens bigint, full binary, rest binary, topic bigint")


def _pieces_of(batch: pa.RecordBatch, pieces: list, texts: list[np.ndarray], starts: np.ndarray, base: int) -> pa.RecordBatch:
    text, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*pieces))
    ids = [texts[t][s:s + n].astype("<u4").tobytes() for t, s, n in zip(text, start, length)]
    return pa.RecordBatch.from_arrays(
        [batch.column("key").take(pa.array(text)), pa.array(start + starts[text]), pa.array(length), pa.array(ids, pa.binary()),
         batch.column("n_tokens").take(pa.array(text)), pa.array(base + 2 * sequence), pa.array(offset)],
        names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id",
                   window: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their token ids and their place in the packed sequences.

    Returns the key, start (ids of the document before the piece), length, ids
    (32-bit little-endian), doc_tokens, sequence_id and offset. Every document ends
    with the id 1; null and empty texts consist of it alone. Each id lies in exactly
    one piece. ``tokenizer`` is the path of a byte-level BPE vocabulary on all machines.
    """
    source = with_small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    tokens = Scratch(docs.sparkSession, "packing").keep(tokenized(source, tokenizer, "text", "key", window), "tokens")
    schema = f"key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def base() -> int:
        return TaskContext.get().partitionId() << 34

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = base()
        for batch in sliced(batches, "full"):
            texts = [np.frombuffer(x.as_py(), dtype=np.uint16) for x in batch.column("full")]
            pieces = [(t, s, window) for t, ids in enumerate(texts) for s in range(0, len(ids), window)]
            if pieces:
                yield _pieces_of(batch, [(*p, n, 0) for n, p in enumerate(pieces)], texts, np.zeros(len(texts), np.int64), used)
                used += 2 * len(pieces)

    def rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = base() + 1
        for batch in _shards(batches):
            texts = [np.frombuffer(x.as_py(), dtype=np.uint16) for x in batch.column("rest")]
            texts_used = [i for i, t in enumerate(texts) if len(t)]
            if not texts_used:
                continue
            batch, texts = batch.take(pa.array(texts_used)), [texts[i] for i in texts_used]
            pieces = pack_shard(texts, window)
            starts = batch.column("n_tokens").to_numpy() // window * window
            yield _pieces_of(batch, pieces, texts, starts, used)
            used += 2 * (1 + max(p[3] for p in pieces))

    whole = tokens.where("n_tokens >= " + str(window)).select("key", "n_tokens", "full").mapInArrow(full, schema)
    # Equal topics may be dealt apart by the second key, so that one frequent passage does not fill a partition.
    dealt = tokens.select("key", "n_tokens", "rest", "topic").repartitionByRange("topic", F.xxhash64("rest", "key"))
    packed = dealt.sortWithinPartitions("topic", "key").drop("topic").mapInArrow(rests, schema)
    return whole.unionByName(packed).withColumnRenamed("key", key)


def _shards(batches: Iterator[pa.RecordBatch], rows: int = SHARD_ROWS) -> Iterator[pa.RecordBatch]:
    """Join small batches and cut large ones into shards of ``rows`` documents."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - count)
            held.append(part)
            count += part.num_rows
            batch = batch.slice(part.num_rows)
            if count == rows:
                yield pa.concat_batches(held)
                held, count = [], 0
    if held:
        yield pa.concat_batches(held)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; the vocabulary lies in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = pack_documents(corpus_table(spark, sf_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
