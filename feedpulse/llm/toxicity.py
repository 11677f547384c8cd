"""Toxicity scores from a convolutional text classifier.

Words are embedded by hashing (two independent word hashes plus the word's
first bytes, so that related spellings share strength). Filters over one, two
and three words are max-pooled over the whole text and combined by a logistic
layer. The network is trained in NumPy on a bounded labelled sample. Its
decision threshold is calibrated separately for each language, which is told
from the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedpulse.llm.hashing import Words, hash_words
from feedpulse.llm.language import held_out
from feedpulse.llm.sampling import drawn_rows, stratified_sample
from feedpulse.llm.tables import corpus_table, sliced, text_array

#: A text is toxic from this score on.
THRESHOLD = 0.7
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
TABLE_BITS = 16
LANGUAGE_BITS = 14
#: Labelled rows used for training, per label, and the longest passage taken of a text.
MAX_ROWS_PER_LABEL = 4000
PASSAGE_CHARS = 6000


def embedding_rows(words: Words) -> np.ndarray:
    """The three embedding rows of every word."""
    shift = np.uint64(64 - TABLE_BITS)
    second = (words.hashes << np.uint64(TABLE_BITS)) >> shift
    return np.stack([(words.hashes >> shift), second + (1 << TABLE_BITS),
                     (words.stems >> shift) + (2 << TABLE_BITS)]).astype(np.int32)


@dataclass
class ToxicityModel:
    """Network weights and, per language, the slope and threshold that calibrate its output."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: float
    language_words: np.ndarray = field(default_factory=lambda: np.zeros((1 << LANGUAGE_BITS, 1), np.float32))
    slopes: np.ndarray = field(default_factory=lambda: np.ones(1))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def pooled(self, words: Words) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Max-pooled activations per text, the winning positions, and the embedded words."""
        texts = len(words.bounds) - 1
        rows = embedding_rows(words)
        embedded = sum(self.embeddings.take(r, axis=0) for r in rows)
        used = np.flatnonzero(np.diff(words.bounds))
        pools = np.zeros((texts, len(WIDTHS) * FILTERS), dtype=np.float32)
        maps = []
        for place, (width, weight, bias) in enumerate(zip(WIDTHS, self.filters, self.biases)):
            signal = embedded @ weight[0]
            for step in range(1, width):
                # The word `step` further on counts only inside the same text.
                follower = embedded[step:] @ weight[step]
                last = np.repeat(words.bounds[1:], np.diff(words.bounds))[:len(follower)]
                follower[np.arange(len(follower)) + step >= last] = 0
                signal[:len(follower)] += follower
            maps.append(signal)
            if len(used):
                top = np.maximum.reduceat(signal, words.bounds[used], axis=0) + bias
                pools[used, place * FILTERS:(place + 1) * FILTERS] = np.maximum(top, 0)
        return pools, maps, embedded

    def languages(self, words: Words) -> np.ndarray:
        """The language group whose training words fit each text best."""
        sums = np.zeros((len(words.bounds) - 1, self.language_words.shape[1]))
        used = np.flatnonzero(np.diff(words.bounds))
        if len(used) and sums.shape[1] > 1:
            fits = self.language_words.take((words.hashes >> np.uint64(64 - LANGUAGE_BITS)).astype(np.int32), axis=0)
            sums[used] = np.add.reduceat(fits, words.bounds[used], axis=0)
        return sums.argmax(axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Calibrated scores from 0 to 1; `THRESHOLD` is the decision point of every language."""
        words = hash_words(texts)
        pools, _, _ = self.pooled(words)
        group = self.languages(words)
        logit = (pools @ self.output + self.offset - self.thresholds[group]) * self.slopes[group]
        return _sigmoid(logit + np.log(THRESHOLD / (1 - THRESHOLD)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _subset(words: Words, texts: np.ndarray) -> Words:
    sizes = np.diff(words.bounds)[texts]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[texts] - bounds[:-1], sizes)
    return Words(words.hashes[at], bounds, words.letters[at], words.stems[at])


def _pieces(words: Words, size: int = 1 << 16) -> Iterator[tuple[slice, Words]]:
    """Consecutive texts with about ``size`` words together, so that what is computed per word stays small."""
    low, texts = 0, len(words.bounds) - 1
    while low < texts:
        first = words.bounds[low]
        high = max(low + 1, int(np.searchsorted(words.bounds, first + size, side="right")) - 1)
        held = slice(first, words.bounds[high])
        yield slice(low, high), Words(words.hashes[held], words.bounds[low:high + 1] - first, words.letters[held],
                                      words.stems[held])
        low = high


class _Adam:
    def __init__(self, shape, rate):
        self.rate, self.m, self.v, self.t = rate, np.zeros(shape, np.float32), np.zeros(shape, np.float32), 0

    def step(self, value, grad, rows=slice(None)):
        self.t += 1
        self.m[rows] = 0.9 * self.m[rows] + 0.1 * grad
        self.v[rows] = 0.99 * self.v[rows] + 0.01 * grad * grad
        value[rows] -= self.rate * (self.m[rows] / (1 - 0.9 ** self.t)) / (np.sqrt(self.v[rows] / (1 - 0.99 ** self.t)) + 1e-6)


def train(texts: list[str], toxic: list[int], langs: list[str], epochs: int = 8, batch: int = 64,
          min_steps: int = 240, seed: int = 5) -> ToxicityModel:
    """Fit the network, then calibrate it per language on every fifth text, left out of the fit.

    Small samples are passed over more often, for ``min_steps`` updates at least.
    """
    rng = np.random.default_rng(seed)
    scale = 0.1
    model = ToxicityModel(
        (rng.standard_normal((3 << TABLE_BITS, DIMENSIONS)) * scale).astype(np.float32),
        [(rng.standard_normal((w, DIMENSIONS, FILTERS)) / np.sqrt(w * DIMENSIONS)).astype(np.float32) for w in WIDTHS],
        [np.full(FILTERS, 0.05, np.float32) for _ in WIDTHS],
        (rng.standard_normal(len(WIDTHS) * FILTERS) * 0.1).astype(np.float32), 0.0)
    truth = np.asarray(toxic, dtype=np.float32)
    if not len(truth):
        model.offset = -3.0
        return model
    words = hash_words(text_array(pa.array(texts, pa.string())))
    kept = np.array([i for i in range(len(truth)) if i % 5 or len(truth) < 50])
    table, out, off = _Adam(model.embeddings.shape, 0.02), _Adam(model.output.shape, 0.01), _Adam(1, 0.01)
    convs = [(_Adam(w.shape, 0.005), _Adam(b.shape, 0.005)) for w, b in zip(model.filters, model.biases)]
    offset = np.zeros(1, np.float32)
    for _ in range(max(epochs, min_steps // -(-len(kept) // batch))):
        order = rng.permutation(kept)
        for low in range(0, len(order), batch):
            chosen = order[low:low + batch]
            part = _subset(words, chosen)
            pools, maps, embedded = model.pooled(part)
            error = (_sigmoid(pools @ model.output + offset[0]) - truth[chosen]) / len(chosen)
            back = error[:, None] * model.output[None, :] * (pools > 0)
            gradient = np.zeros_like(embedded)
            for place, (width, signal) in enumerate(zip(WIDTHS, maps)):
                weight = model.filters[place]
                to_filter, to_bias = np.zeros_like(weight), np.zeros(FILTERS, np.float32)
                for text in np.flatnonzero(np.diff(part.bounds)):
                    first, last = part.bounds[text], part.bounds[text + 1]
                    flow = back[text, place * FILTERS:(place + 1) * FILTERS]
                    if not flow.any():
                        continue
                    winners = first + signal[first:last].argmax(axis=0)
                    to_bias += flow
                    for step in range(width):
                        at = winners + step
                        live = np.where(at < last, flow, 0).astype(np.float32)
                        at = np.minimum(at, last - 1)
                        to_filter[step] += embedded[at].T * live
                        np.add.at(gradient, at, live[:, None] * weight[step].T)
                convs[place][0].step(weight, to_filter)
                convs[place][1].step(model.biases[place], to_bias)
            out.step(model.output, pools.T @ error + 1e-4 * model.output)
            off.step(offset, np.array([error.sum()], np.float32))
            touched = np.flatnonzero(gradient.any(axis=1))
            if len(touched):
                rows = embedding_rows(part)[:, touched].ravel()
                unique, back_to = np.unique(rows, return_inverse=True)
                sums = np.zeros((len(unique), DIMENSIONS), np.float32)
                np.add.at(sums, back_to, np.tile(gradient[touched], (3, 1)))
                table.step(model.embeddings, sums, unique)
    model.offset = float(offset[0])
    # Rows that no training text uses carry no evidence.
    unseen = np.ones(len(model.embeddings), dtype=bool)
    for _, part in _pieces(words):
        unseen[embedding_rows(part).ravel()] = False
    model.embeddings[unseen] = 0
    _calibrate(model, words, truth, langs)
    return model


def _calibrate(model: ToxicityModel, words: Words, truth: np.ndarray, langs: list[str]) -> None:
    names = sorted({x for x in langs if x is not None}) or [""]
    counts = np.full((1 << LANGUAGE_BITS, len(names)), 0.5)
    code = np.array([names.index(x) if x in names else 0 for x in langs])
    for texts, part in _pieces(words):
        owner = np.repeat(code[texts], np.diff(part.bounds))
        np.add.at(counts, ((part.hashes >> np.uint64(64 - LANGUAGE_BITS)).astype(np.int64), owner), 1)
    model.language_words = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    logits, group = np.zeros(len(truth)), np.zeros(len(truth), np.int64)
    for texts, part in _pieces(words):
        logits[texts] = model.pooled(part)[0] @ model.output + model.offset
        group[texts] = model.languages(part)
    left_out = np.arange(len(truth)) % 5 == 0
    model.slopes, model.thresholds = np.ones(len(names)), np.zeros(len(names))
    for g in range(len(names)):
        own = (group == g) & left_out
        if min(truth[own].sum(), (1 - truth[own]).sum()) < 10:
            own = left_out if min(truth[left_out].sum(), (1 - truth[left_out]).sum()) >= 10 else np.ones(len(truth), bool)
        model.thresholds[g] = _best_cut(logits[own], truth[own])


def _best_cut(logits: np.ndarray, truth: np.ndarray) -> float:
    """The middle of the widest range of cuts with the fewest errors, false alarms counting double."""
    order = np.argsort(logits)
    x, y = logits[order], truth[order]
    missed = np.concatenate(([0], np.cumsum(y)))
    alarms = np.concatenate((np.cumsum((1 - y)[::-1])[::-1], [0]))
    cost = missed + 2 * alarms
    edges = np.concatenate(([x[0] - 1], x, [x[-1] + 1]))
    widths = np.where(cost == cost.min(), edges[1:] - edges[:-1], -1)
    at = int(widths.argmax())
    return float((edges[at] + edges[at + 1]) / 2)


def fit_toxicity_model(labelled: DataFrame, text: str = "text", toxic: str = "toxic", lang: str = "lang",
                       key: str = "doc_id", max_rows: int = MAX_ROWS_PER_LABEL,
                       passage_chars: int = PASSAGE_CHARS) -> ToxicityModel:
    """Train on about ``max_rows`` hash-drawn rows of each label.

    A text gives at most ``passage_chars`` characters, from a place drawn by hash.

    Rows with null text or label are not used; a null language joins the first group.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(toxic).alias("toxic"),
                           F.col(lang).alias("lang"))
    rows = rows.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1))
    later = F.greatest(F.lit(1), F.char_length("text") - F.lit(passage_chars) + 1)
    passage = F.substring("text", (F.pmod(F.xxhash64("key"), later.cast("long")) + 1).cast("int"), F.lit(passage_chars))
    sample = stratified_sample(rows, "toxic", F.col("key"), max_rows,
                               [F.xxhash64("key", F.lit("order")).alias("order"), passage.alias("text"), F.col("toxic"), F.col("lang")])
    return train([r["text"] for r in sample], [r["toxic"] for r in sample], [r["lang"] for r in sample])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score_col: str = "score") -> DataFrame:
    """Add the toxicity score of every whole text; null and empty texts are scored as texts without words.

    An existing column of the output name is replaced.
    """
    kept = docs.drop(score_col)
    schema = StructType([*kept.schema.fields, StructField(score_col, DoubleType())])
    shared = kept.sparkSession.sparkContext.broadcast(model)
    place = kept.columns.index(text)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, place, 1 << 20):
            scores = shared.value.scores(text_array(batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, score_col])

    return kept.mapInArrow(apply, schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a third of the documents are left out of learning."""
    docs = corpus_table(spark, sf_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
    labels = corpus_table(spark, sf_dir, "labels").select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    # Drawn before the texts join: at most a few thousand keys go to the texts, not the texts to them.
    drawn = drawn_rows(labels.where(~held_out(F.col("doc_id"), 3, 1)), "toxic", F.col("doc_id"), MAX_ROWS_PER_LABEL)
    labelled = docs.join(F.broadcast(drawn), "doc_id")
    scored = score_toxicity(docs.select("doc_id", "held_out", "text"), fit_toxicity_model(labelled)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
