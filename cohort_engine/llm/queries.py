"""Each operator applied to its whole table, as a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_engine.llm import benchmark_leaks as leaks
from cohort_engine.llm import boilerplate
from cohort_engine.llm import collocations as phrases
from cohort_engine.llm import exact_copies as copies
from cohort_engine.llm import fill_in_middle as middles
from cohort_engine.llm import language_id as languages
from cohort_engine.llm import personal_data as personal
from cohort_engine.llm import repeated_passages as repeats
from cohort_engine.llm import sequence_packing as packing
from cohort_engine.llm import similar_documents as similar
from cohort_engine.llm import text_quality as quality
from cohort_engine.storage import ensure_checkpoint_dir

BASE_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return copies.exact_copies(_table(spark, folder, "documents")).drop("text_key")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return leaks.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts by kind, and the spans as text."""
    found = personal.personal_data(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from learning."""
    documents = _table(spark, folder, "documents")
    models = languages.learn_languages(documents.where(_fold(3) != 1))
    found = languages.identify_languages(documents, models)
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a fifth of them is held out from learning."""
    ensure_checkpoint_dir(spark)
    statistics = quality.document_statistics(_table(spark, folder, "documents")).checkpoint()
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(statistics, quality.fit_quality(statistics.join(labels, "doc_id")))
    return scored.select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of documents that share nine tenths of their three-word shingles."""
    return similar.similar_documents(_table(spark, folder, "documents"), shingle_words=3, percent=90).drop("text_key", "first")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removing strings of 50 bytes that an earlier one holds."""
    cut = repeats.without_repeats(_table(spark, folder, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["begin"])
    return cut.select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return phrases.collocations(_table(spark, folder, "documents"))


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document after its middle moved to the end, and of the text restored from that."""
    moved = middles.fill_in_middle(_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        digest(F.col("output")).alias("output_sha256"), digest(middles.restored_text("output", "form")).alias("restored_sha256"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The rule counts of every document and whether its lines hold enough content to keep it."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return boilerplate.judge_documents(documents, boilerplate.learn_lines(documents, labels))
