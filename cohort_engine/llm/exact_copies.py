"""Exact duplicates by merging sorted runs of digests along a tree.

Every text is reduced to a digest inside the scan. The digests of one scan
partition form a run; neighbouring runs are merged round by round, and each
merge keeps, of equal digests, only the entry that ranks first and the number
of rows behind it. A text with very many copies therefore travels as at most
one entry per run, however many rows hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_engine.llm.rows import NO_ID, only, text_key
from cohort_engine.storage import ensure_checkpoint_dir

#: Runs merged into one in each round.
FAN_IN = 8
#: Runs at the leaves of the tree; scan partitions share them evenly.
LEAVES = 64

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def squeezed(text: Column) -> Column:
    """The text without spaces, tabs and line breaks; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def merge_runs(runs: DataFrame, leaves: int = LEAVES, fan_in: int = FAN_IN) -> DataFrame:
    """One row per digest over all runs: its first-ranked entry and its row count.

    ``runs`` has ``run``, the columns ``digest``, ``check`` and ``squeezed_bytes``
    that must all agree for two texts to count as equal, and ``shortfall``,
    ``id`` and ``text_key``, by which the entry that stays ranks first.
    """
    same = ["digest", "check", "squeezed_bytes"]
    merged = runs.withColumn("copies", F.lit(1).cast("long"))
    while True:
        merged = merged.groupBy("run", *same).agg(
            F.min(F.struct("shortfall", "id", "text_key")).alias("first"), F.sum("copies").alias("copies")
        ).select("run", *same, "first.shortfall", "first.id", "first.text_key", "copies")
        if leaves <= 1:
            return merged.drop("run")
        leaves = -(-leaves // fan_in)
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))


def exact_copies(documents: DataFrame, leaves: int = LEAVES, fan_in: int = FAN_IN) -> DataFrame:
    """Mark the copies among ``documents`` (``doc_id``, ``text``).

    Two texts are equal when they agree after deleting white space. Of equal
    texts the one with the most code points stays, then the smallest
    ``doc_id``. Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``, ``text_key`` (``xxhash64`` of the text).

    Null texts count as empty, so all texts without a visible character are
    copies of each other. Rows that repeat a ``doc_id`` and its text count
    towards ``group_size``, and each of them is marked as kept if that id
    stays. Null ids rank after all others. Other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    clean = squeezed(F.col("text"))
    digests = documents.select("doc_id", "text", clean.alias("clean")).select(
        "doc_id",
        F.sha2(F.col("clean").cast("binary"), 256).alias("digest"),
        F.xxhash64("clean").alias("check"),
        F.octet_length("clean").cast("long").alias("squeezed_bytes"),
        (-F.length(F.coalesce("text", F.lit("")))).cast("long").alias("shortfall"),
        F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
        text_key().alias("text_key"),
        (F.spark_partition_id() % leaves).alias("run"),
    ).checkpoint()
    groups = merge_runs(digests.drop("doc_id"), leaves, fan_in).checkpoint()
    same = ["digest", "check", "squeezed_bytes"]
    kept = groups.select(*same, F.struct("id", "text_key").alias("keep"), "copies")
    return digests.join(kept, same).select(
        "doc_id",
        F.when(F.col("keep.id") < NO_ID, F.col("keep.id")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.struct("id", "text_key") == F.col("keep")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "text_key",
    )


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents with one row left of every group of equal texts, all columns kept."""
    return only(documents, exact_copies(documents).where("kept"))
