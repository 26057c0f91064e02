"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables folder) that returns the
documents it keeps, with all their columns; the last returns the packed pieces.
:func:`run` writes every stage's result as Parquet and reads it again for the
next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohort_engine.llm.benchmark_leaks import without_leaks
from cohort_engine.llm.exact_copies import without_copies
from cohort_engine.llm.language_id import identify_languages, learn_languages
from cohort_engine.llm.rows import only
from cohort_engine.llm.sequence_packing import pack_documents
from cohort_engine.llm.similar_documents import without_similar
from cohort_engine.storage import workspace_root


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; texts without letters and gibberish go."""
    return only(docs, identify_languages(docs, learn_languages(docs)).where("accepted"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    return without_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies: 80 percent of five-word shingles shared."""
    return without_similar(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in full training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("exact copies", distinct_texts),
    ("near copies", dissimilar_texts),
    ("benchmark passages", clean_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; each run writes to a folder of its own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{workspace_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
