"""Licence scans: a trained paragraph classifier confirmed by template comparison.

A multinomial logistic regression on sparse word n-grams names the licence
family of a paragraph. A class for ordinary sentences and a probability floor
calibrated on held-out passages make up the unknown class, and a family counts
only if the paragraph also shares its word pairs with one of the family's
notices. All steps are DataFrame and ML pipeline operations inside Spark's JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.licence_texts import ANCHORS, NOTICES, ORDINARY, statements
from feedpulse.llm.scratch import Scratch
from feedpulse.llm.tables import corpus_table

UNKNOWN = "unknown"
#: Share of word pairs that a paragraph and a notice must have in common.
CONFIRMED = 0.6
_ANCHOR = "(?i)" + "|".join(ANCHORS)
#: Paragraphs end at blank lines, after a line that ends a clause, and after a short line before a capital letter.
#: Other line ends only wrap the text.
# A match starts with the line end, so that Java looks around only there.
_PARAGRAPH_END = r"\n(?:\s*\n\s*|(?<=[.!?:;][ \t]{0,9}\r?\n)|(?<![^\r\n]{40}\r?\n)(?=\p{Lu}))"
#: Words in a training passage cut from a notice, at least.
_PASSAGE = 5


def words(text: Column) -> Column:
    """Lower-case words of letters and digits, whatever separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_runs(tokens: Column, size: int) -> Column:
    """All runs of ``size`` neighbouring words as texts."""
    runs = tokens
    for step in range(1, size):
        runs = F.zip_with(runs, F.slice(tokens, step + 1, F.greatest(F.size(tokens), F.lit(1))),
                          lambda a, b: F.concat_ws(" ", a, b))
    return F.slice(runs, 1, F.greatest(F.size(tokens) - (size - 1), F.lit(0)))


def _with_features(rows: DataFrame) -> DataFrame:
    """Add ``pairs`` and ``features``, all runs of one to three words, to rows with ``tokens``."""
    triples = F.zip_with("pairs", F.slice("tokens", 3, F.greatest(F.size("tokens"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    triples = F.slice(triples, 1, F.greatest(F.size("tokens") - 2, F.lit(0)))
    return rows.withColumn("pairs", word_runs(F.col("tokens"), 2)).withColumn("features", F.concat("tokens", "pairs", triples))


def training_passages(spark: SparkSession) -> DataFrame:
    """Labelled passages: every notice whole and cut at each word, and the ordinary sentences likewise.

    The passages of one notice weigh 1 together.
    """
    labels = [*NOTICES, UNKNOWN]
    rows = [(float(labels.index(family)), text) for family in NOTICES for text in statements(family)]
    rows += [(float(len(NOTICES)), text) for text in ORDINARY]
    texts = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in rows])))
    tokens = texts.select("label", F.col("text").alias("notice"), words(F.col("text")).alias("tokens"))
    size = F.size("tokens")
    starts = F.sequence(F.lit(1), F.greatest(size - (_PASSAGE - 1), F.lit(1)))
    cut = tokens.select("label", "notice", "tokens", F.explode(starts).alias("start"))
    passages = cut.select("label", "notice", F.explode(F.array(
        F.expr("slice(tokens, start, 8)"), F.expr("slice(tokens, start, 20)"), F.col("tokens"))).alias("tokens"))
    weight = 1 / F.count("*").over(Window.partitionBy("notice"))
    return _with_features(passages.distinct().withColumn("weight", weight)).drop("pairs")


@dataclass
class LicenceModel:
    """The fitted pipeline, its families in label order and the calibrated probability floor."""

    pipeline: PipelineModel
    families: list[str]
    floor: float


def fit_licence_model(spark: SparkSession) -> LicenceModel:
    """Train on four fifths of the passages; the rest sets the floor that 99 of 100 right answers pass."""
    passages = training_passages(spark).withColumn("fold", F.pmod(F.xxhash64("tokens"), F.lit(5)))
    passages = Scratch(spark, "licences").keep(passages.coalesce(1), "passages")
    # A notice that is its own only passage is always learned.
    fitted = passages.where("fold > 0 or weight = 1")
    counts = CountVectorizer(inputCol="features", outputCol="vector", binary=True).fit(fitted)
    model = LogisticRegression(featuresCol="vector", labelCol="label", weightCol="weight",
                               family="multinomial", regParam=0.002, maxIter=25).fit(counts.transform(fitted))
    pipeline = PipelineModel([counts, model])
    checked = pipeline.transform(passages.where("fold = 0")).where("prediction = label")
    floor = checked.agg(F.percentile_approx(F.array_max(vector_to_array("probability")), 0.01)).first()[0]
    # Scans read the probabilities alone; every further output would be computed for each paragraph again.
    model.setRawPredictionCol("").setPredictionCol("")
    return LicenceModel(pipeline, [*NOTICES, UNKNOWN], float(floor or 0.5))


def _notice_pairs() -> Column:
    """Word pairs of every notice by family."""
    return F.create_map(*[x for family in NOTICES for x in (
        F.lit(family), F.array(*[word_runs(words(F.lit(text)), 2) for text in statements(family)]))])


def scan_licences(docs: DataFrame, model: LicenceModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per paragraph that names a licence or speaks of licensing: key, paragraph (its number
    from 0), licence, probability, similarity to the nearest notice, and the paragraph.

    Every paragraph of every text is classified. ``licence`` is ``unknown`` where a
    paragraph speaks of licensing, but the classifier is unsure or no notice confirms
    it. Texts without such a paragraph, and null or empty ones, give no row; repeated
    rows give theirs each. Long texts are read whole.
    """
    asked = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    lines = asked.select("key", F.posexplode(F.split("text", _PARAGRAPH_END)).alias("paragraph", "content"))
    scored = model.pipeline.transform(_with_features(lines.withColumn("tokens", words(F.col("content")))))
    # An exploded value is computed once, where a plain column would be again for the filter and each use.
    chances = scored.select("key", "paragraph", "content", F.explode(F.array(vector_to_array("probability"))).alias("chances"))
    speaks = F.col("content").rlike(_ANCHOR)
    best = chances.withColumn("probability", F.array_max("chances")).withColumn("label", F.array_position("chances", F.col("probability")) - 1)
    named = best.where((F.col("label") != len(NOTICES)) | speaks).select(
        "key", "paragraph", "content", "probability", word_runs(words(F.col("content")), 2).alias("pairs"),
        F.array(*[F.lit(f) for f in model.families])[F.col("label").cast("int")].alias("family"))
    shared = F.transform(_notice_pairs()[F.col("family")], lambda notice: F.size(F.array_intersect("pairs", notice)) / F.greatest(
        F.lit(1), F.least(F.size(F.array_distinct("pairs")), F.size(F.array_distinct(notice)))))
    compared = named.withColumn("similarity", F.coalesce(F.array_max(shared), F.lit(0.0)))
    sure = (F.col("probability") >= model.floor) & (F.col("similarity") >= CONFIRMED)
    compared = compared.withColumn("sure", sure).where(F.col("sure") | speaks)
    return compared.select(F.col("key").alias(key), "paragraph", F.when(F.col("sure"), F.col("family")).otherwise(F.lit(UNKNOWN)).alias("licence"),
                           "probability", "similarity", F.col("content").alias("text"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence statements of all documents."""
    return scan_licences(corpus_table(spark, sf_dir, "documents"), fit_licence_model(spark))
