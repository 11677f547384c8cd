"""Passages that occur more than once in a corpus, found by seed and extend.

A window of consecutive words is repeated if the same words start anywhere else.
Every window has one anchor: its short run of words with the smallest hash
(winnowing), so equal windows have equal anchors at equal places. The windows of
one anchor lie next to each other; together they are the anchor's reach, which is
as far as a match can be extended from it to both sides.

1. Anchors that occur once are left out.
2. Occurrences with the same anchor and the same reach are repeated as a whole.
   Copies of any number are one group here, so no pairs are formed.
3. Where reaches of one anchor differ, each distinct one is extended word by word:
   every stretch to the left and right that makes a window is compared by its hash.

Touching repeated windows of a document join into its maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.hashing import Spans, hash_tokens, mix, text_bytes
from feedpulse.llm.scratch import Scratch
from feedpulse.llm.tables import corpus_table, sliced, text_array

WINDOW_WORDS = 35
ANCHOR_WORDS = 10


class Reaches(NamedTuple):
    """Anchors of all windows of a batch of texts: the owning text, first window and number of windows of each."""

    owners: np.ndarray
    anchors: np.ndarray
    reaches: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value of every ``width`` neighbours."""
    at, step = np.arange(len(values)), 1

    def joined(at: np.ndarray, shift: int) -> np.ndarray:
        left, right = at[:len(at) - shift], at[shift:]
        return np.where(values[right] < values[left], right, left)

    while 2 * step <= width:
        at = joined(at, step)
        step *= 2
    return joined(at, width - step) if width > step else at


def find_reaches(spans: Spans, bounds: np.ndarray, window: int, anchor: int) -> Reaches:
    """Anchor every window of the texts whose words lie between ``bounds``."""
    words = int(bounds[-1])
    if words < window:
        return Reaches(*[np.zeros(0, np.int64)] * 5)
    starts = np.arange(words - anchor + 1)
    runs = spans(starts, starts + anchor)
    at = _smallest(runs, window - anchor + 1)
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    begins = np.flatnonzero(owners[:words - window + 1] == owners[window - 1:])
    at = at[begins]
    new = np.ones(len(begins), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (begins[1:] != begins[:-1] + 1)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(begins)))
    firsts, at = begins[first], at[first]
    place = (at - firsts).astype(np.uint64) << np.uint64(32) | counts.astype(np.uint64)
    reaches = mix(spans(firsts, firsts + counts + window - 1) + mix(place, 4))
    return Reaches(owners[firsts], runs[at].view(np.int64), reaches.view(np.int64), firsts, counts)


def _each_window(reaches: Reaches, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen reaches' windows: which reach each belongs to, and the word it starts with."""
    held = np.flatnonzero(chosen)
    counts = reaches.windows[held]
    which = np.repeat(held, counts)
    steps = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    return which, reaches.firsts[which] + steps


def _listed(owners: np.ndarray, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each text's hash is in the list of the same text."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
    held = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    own = np.repeat(np.arange(len(sizes)), sizes)

    def keys(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
        return value.view(np.uint64) ^ mix(owner.astype(np.uint64), 5)

    return np.isin(keys(owners, hashes), keys(own, held))


def _scan(window: int, anchor: int, work: Callable, column: str = "text") -> Callable:
    """A function over Arrow batches that hashes the texts of each slice before ``work``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, column):
            data, offsets = text_bytes(text_array(batch.column(column)))
            tokens, bounds = hash_tokens(data, offsets)
            spans = Spans(tokens.hashes)
            yield work(batch, data, offsets, tokens, bounds, spans, find_reaches(spans, bounds, window, anchor))
    return run


def _seeds(batch, data, offsets, tokens, bounds, spans, found: Reaches) -> pa.RecordBatch:
    """Anchor and reach of every occurrence."""
    return pa.RecordBatch.from_pydict({
        "text_id": batch.column("text_id").take(pa.array(found.owners)), "anchor": found.anchors, "reach": found.reaches})


def _extensions(batch, data, offsets, tokens, bounds, spans, found: Reaches, window: int) -> pa.RecordBatch:
    """Every window of the listed reaches; a reach that a text holds repeatedly is extended once."""
    listed = np.flatnonzero(_listed(found.owners, found.reaches, batch.column("open")))
    _, once = np.unique(np.stack((found.owners[listed], found.reaches[listed])), axis=1, return_index=True)
    chosen = np.zeros(len(found.owners), dtype=bool)
    chosen[listed[once]] = True
    which, starts = _each_window(found, chosen)
    return pa.RecordBatch.from_pydict({
        "text_id": batch.column("text_id").take(pa.array(found.owners[which])), "anchor": found.anchors[which],
        "stretch": spans(starts, starts + window).view(np.int64)})


def _without_repeats(batch, data, offsets, tokens, bounds, spans, found: Reaches, window: int) -> pa.RecordBatch:
    """The kept words of every text, joined by one space, and its numbers of words."""
    whole = _listed(found.owners, found.reaches, batch.column("whole"))
    _, covered = _each_window(found, whole)
    which, starts = _each_window(found, ~whole)
    part = _listed(found.owners[which], spans(starts, starts + window).view(np.int64), batch.column("parts"))
    words = len(tokens.hashes)
    edges = np.zeros(words + 1, dtype=np.int64)
    for begins in (covered, starts[part]):
        np.add.at(edges, begins, 1)
        np.add.at(edges, begins + window, -1)
    kept = np.flatnonzero(np.cumsum(edges[:words]) == 0)
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[kept]
    last = np.ones(len(kept), dtype=bool)
    last[:-1] = owners[1:] != owners[:-1]
    # A kept word takes the byte after it along, which becomes the space before the next one.
    begins, ends = tokens.begins[kept], tokens.begins[kept] + tokens.letters[kept]
    marks = np.zeros(len(data) + 2, dtype=np.int8)
    marks[begins] += 1
    marks[ends + ~last] -= 1
    held = np.cumsum(marks[:len(data)], dtype=np.int8).view(bool)
    spaced = data.copy()
    spaced[ends[~last]] = 0x20
    sizes = np.bincount(owners, weights=ends - begins + ~last, minlength=batch.num_rows).astype(np.int64)
    ends_at = np.concatenate(([0], np.cumsum(sizes)))
    texts = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(ends_at.tobytes()), pa.py_buffer(spaced[held].tobytes()))
    counts = np.diff(bounds)
    return pa.RecordBatch.from_pydict({
        "key": batch.column("key"), "kept": texts.cast(pa.string()), "n_words": counts,
        "n_removed": counts - np.bincount(owners, minlength=batch.num_rows)})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                   anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Take every word out of ``text`` that lies in a run of ``window`` words which also starts anywhere else.

    One row per document: ``key``, ``kept`` (the words left, joined by one space),
    ``n_words`` and ``n_removed``. Words stand between ASCII white space and count
    unchanged. All occurrences go, the first included, and a passage that one
    document holds twice is repeated too; what is repeated is judged on the input.
    Null, empty and short texts lose nothing; repeated rows lose all words if they
    have ``window`` or more. Other columns may have any name.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeated-passages")
    # The id only brings a text together with its own findings, which are matched by content again.
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                        F.xxhash64(F.col(key).cast("string"), F.col(text)).alias("text_id"))
    seeds = texts.select("text_id", "text").mapInArrow(_scan(window, anchor, _seeds), "text_id bigint, anchor bigint, reach bigint")
    # Written first, so that Spark can split the join where one anchor has very many occurrences.
    common = scratch.keep(seeds.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    seeds = scratch.keep(seeds.join(common, "anchor"), "seeds")

    groups = scratch.keep(seeds.groupBy("anchor", "reach").agg(F.count("*").alias("n"), F.min("text_id").alias("text_id")), "groups")
    whole = seeds.join(groups.where("n > 1").select("anchor", "reach"), ["anchor", "reach"])
    whole = whole.groupBy("text_id").agg(F.collect_set("reach").alias("whole"))

    differing = groups.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    opened = groups.join(differing.select("anchor"), "anchor").groupBy("text_id").agg(F.collect_set("reach").alias("open"))
    # Both joins take the texts as they are, so that Spark shuffles them once for the two.
    stretches = texts.join(opened, "text_id").mapInArrow(
        _scan(window, anchor, lambda *a: _extensions(*a, window)), "text_id bigint, anchor bigint, stretch bigint")
    twice = stretches.groupBy("anchor", "stretch").count().where("count > 1").select("anchor", "stretch")
    parts = stretches.join(twice, ["anchor", "stretch"]).groupBy("text_id").agg(F.collect_set("stretch").alias("parts"))

    none = F.array().cast("array<bigint>")
    found = whole.join(parts, "text_id", "full").select(
        "text_id", F.coalesce("whole", none).alias("whole"), F.coalesce("parts", none).alias("parts"))
    kind = texts.schema["key"].dataType.simpleString()
    return texts.join(found, "text_id", "left").mapInArrow(
        _scan(window, anchor, lambda *a: _without_repeats(*a, window)),
        f"key {kind}, kept string, n_words bigint, n_removed bigint").withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more that occur more than once."""
    rows = remove_repeats(corpus_table(spark, sf_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
