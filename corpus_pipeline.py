"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.language import UNDETERMINED, fit_language_model, identify_languages
from feedpulse.llm.mixing import mix_sources
from feedpulse.llm.near_duplicates import without_near_duplicates
from feedpulse.llm.packing import VOCABULARY_FILE, pack_documents
from feedpulse.llm.scratch import Scratch
from feedpulse.llm.secrets import mask_secrets
from feedpulse.llm.tables import corpus_table

#: Texts whose likeliest language is less probable than this are in none of the known languages.
LEAST_LANGUAGE_SCORE = 0.35


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language, and correct the language of the others.

    Where no document has a language to learn from, all of them stay as they are.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    row = docs.select(F.struct("*").alias("row"), "text")
    found = identify_languages(row, model)
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.select(*[F.col("lang_pred" if c == "lang" else f"row.{c}").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal and nearly equal texts."""
    return without_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live secrets in the texts; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents so that the sources reach their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


STAGES = [
    ("identify language", identify_language),
    ("drop near-duplicates", drop_near_duplicates),
    ("remove secrets", remove_secrets),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written to the shared folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
