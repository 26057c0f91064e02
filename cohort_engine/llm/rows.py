"""Pick whole rows of a documents table by what an operator decided about them.

Operators name a document by ``doc_id`` and ``text_key``, a hash of its text, so
that rows which share an id but not a text are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a missing id, which ranks after all others.
NO_ID = 2**63 - 1


def text_key() -> Column:
    """The hash of a row's text."""
    return F.xxhash64("text")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumns({"__id": F.coalesce("doc_id", F.lit(NO_ID)), "__key": text_key()})


def _names(chosen: DataFrame) -> DataFrame:
    return chosen.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("__id"), F.col("text_key").alias("__key")).distinct()


def only(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows named in ``chosen``, with all their columns; one row of those that repeat id and text."""
    turn = F.row_number().over(Window.partitionBy("__id", "__key").orderBy("__id"))
    kept = _keyed(documents).join(_names(chosen), ["__id", "__key"], "left_semi")
    return kept.withColumn("__turn", turn).where("__turn = 1").drop("__id", "__key", "__turn")


def without(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows not named in ``chosen``, with all their columns."""
    return _keyed(documents).join(_names(chosen), ["__id", "__key"], "left_anti").drop("__id", "__key")
