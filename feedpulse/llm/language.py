"""Language identification with a sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed character n-grams of the letters of a
text. The model is trained on a bounded labelled sample with the
follow-the-regularised-leader update and elastic-net penalties; a temperature
fitted on rows left out of training calibrates its probabilities. Applying the
model is one array pass over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedpulse.llm.sampling import stratified_sample
from feedpulse.llm.tables import corpus_table, sliced, with_small_batches

UNDETERMINED = "und"
ORDERS = (2, 3)
BUCKET_BITS = 16
#: Labelled rows used for training, per language, and characters read of each.
MAX_ROWS_PER_LANGUAGE = 1500
PASSAGE_CHARS = 2000
#: Scales term frequencies so that weights stay near one.
GAIN = 30.0


def _letter_codes() -> np.ndarray:
    codes = np.full(0x110000, 32, dtype=np.uint32)
    for point in range(0x110000):
        if chr(point).isalpha():
            low = chr(point).lower()
            codes[point] = ord(low[0])
    return codes


_codes: list[np.ndarray] = []


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of joined texts: buckets[order, position], text starts, letters per text."""
    if not _codes:
        _codes.append(_letter_codes())
    joined = " ".join(texts) + "   "
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = _codes[0].take(points)
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    starts = np.cumsum(sizes) - sizes
    counts = np.add.reduceat((letters != 32).astype(np.int64), starts)
    total = int(sizes.sum())
    buckets = np.empty((len(ORDERS), total), dtype=np.int32)
    for row, order in enumerate(ORDERS):
        code = letters[:total] * np.uint32(0x9E3779B1)
        for step in range(1, order):
            code = (code ^ letters[step:total + step]) * np.uint32(0x85EBCA6B + 2 * step)
        buckets[row] = (code >> np.uint32(32 - BUCKET_BITS)) + (row << BUCKET_BITS)
    return buckets, starts, counts


@dataclass
class LanguageModel:
    """Languages, weights per n-gram bucket (IDF included) and the calibration temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores per text and language, and the number of letters of each text."""
        buckets, starts, letters = ngram_buckets(texts)
        summed = sum(np.add.reduceat(self.weights.take(row, axis=0), starts, axis=0) for row in buckets)
        return summed * (GAIN / np.maximum(letters, 1))[:, None] + self.bias, letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language and its calibrated probability; texts without a letter get ``und`` and 0."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        logits, letters = self.logits(texts)
        chances = _softmax(logits / self.temperature)
        best = chances.argmax(axis=1)
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)]
        return names, np.where(letters > 0, chances.max(axis=1), 0.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.002, l2: float = 0.01, seed: int = 7) -> LanguageModel:
    """Fit the classifier; every fifth example is left out for the temperature."""
    languages = sorted(set(labels))
    size = len(ORDERS) << BUCKET_BITS
    if not texts:
        return LanguageModel([], np.zeros((size, 0), np.float32), np.zeros(0))
    examples = []
    seen_in = np.zeros(size)
    for text, label in zip(texts, labels):
        buckets, _, letters = ngram_buckets([text])
        if letters[0]:
            index, count = np.unique(buckets, return_counts=True)
            seen_in[index] += 1
            examples.append((index, count * (GAIN / letters[0]), languages.index(label)))
    idf = np.log((1 + len(examples)) / (1 + seen_in)) + 1
    z, n = np.zeros((size + 1, len(languages))), np.zeros((size + 1, len(languages)))

    def weights(rows):
        pull = z[rows]
        return np.where(np.abs(pull) > l1, (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(n[rows])) / alpha + l2), 0)

    rng = np.random.default_rng(seed)
    kept = [e for i, e in enumerate(examples) if i % 5 or len(examples) < 50]
    for _ in range(epochs):
        for at in rng.permutation(len(kept)):
            index, tf, label = kept[at]
            rows, x = np.append(index, size), np.append(tf * idf[index], 1.0)
            w = weights(rows)
            error = _softmax(x @ w)
            error[label] -= 1
            step = x[:, None] * error
            grown = n[rows] + step * step
            z[rows] += step - (np.sqrt(grown) - np.sqrt(n[rows])) / alpha * w
            n[rows] = grown
    learned = weights(slice(None))
    model = LanguageModel(languages, (learned[:size] * idf[:, None]).astype(np.float32), learned[size])
    left_out = examples[::5]
    scores = np.array([tf @ model.weights[index] + model.bias for index, tf, _ in left_out])
    truth = np.array([label for _, _, label in left_out])
    choices = np.geomspace(0.25, 8, 41)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(loss))])
    return model


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       max_rows: int = MAX_ROWS_PER_LANGUAGE, passage_chars: int = PASSAGE_CHARS) -> LanguageModel:
    """Train on a hash-drawn sample of at most about ``max_rows`` rows per language.

    Rows with null text, language or key are not used. Each drawn text gives a
    passage of up to ``passage_chars`` characters from a place drawn by hash, and a short
    one, so that short texts are known too.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    span = F.greatest(F.lit(1), F.char_length("text") - F.lit(passage_chars))
    at = (F.pmod(F.xxhash64("key"), span.cast("long")) + 1).cast("int")
    sample = stratified_sample(rows, "lang", F.col("key"), max_rows,
                               [F.col("lang"), F.substring(F.col("text"), at, F.lit(passage_chars)).alias("text")])
    texts, labels = [], []
    for i, row in enumerate(sample):
        texts += [row["text"], row["text"][i % 7 * 10:][:40]]
        labels += [row["lang"]] * 2
    return train(texts, labels)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the predicted language and its probability; the whole text counts.

    Null texts and texts without a letter get ``und`` and score 0. Existing
    columns of the two output names are replaced.
    """
    kept = with_small_batches(docs).drop(lang_col, score_col)
    schema = StructType([*kept.schema.fields, StructField(lang_col, StringType()), StructField(score_col, DoubleType())])
    shared = kept.sparkSession.sparkContext.broadcast(model)
    place = kept.columns.index(text)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, place):
            names, scores = shared.value.predict([t or "" for t in batch.column(place).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, lang_col, score_col])

    return kept.mapInArrow(apply, schema)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether the row's key falls into the fold left out of learning; null keys do not."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is left out of learning."""
    docs = corpus_table(spark, sf_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
