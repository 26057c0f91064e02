"""Similarity join of documents on their word shingles, with grouped prefixes.

The shingles of a document are put in one order for the whole corpus, rare ones
first. Documents as similar as asked for must share a shingle among the first
few of each, their prefixes. Equal sets count once, and sets with the same size and
prefix form one group. Groups are joined on the shingles of their prefixes, and
pairs of groups filtered by size and by the place of the shared shingle. The
members of those left are compared by signatures, then on the whole sets.

How common a shingle is comes from a table of counts of fixed size that covers
all documents. It only has to be the same table everywhere: an inexact count
makes candidates more numerous, never the result different.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.llm.arrays import folded_lists, lower_ascii, mix, pieces, shingle_sets, text_bytes
from cohort_engine.llm.bit_tables import bit_table, may_hold
from cohort_engine.llm.links import shingle_table, signature, similar_components
from cohort_engine.llm.rows import NO_ID, only, text_key
from cohort_engine.storage import ensure_checkpoint_dir

#: Words to a shingle, and the least similarity in percent, where nothing else is asked for.
SHINGLE_WORDS, PERCENT = 5, 80
#: Slots of the table of counts, and how many of them make a row.
SLOTS, ROW_SLOTS = 1 << 19, 64


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(batch.column("text"))
    for a, b in pieces(offsets):
        yield from shingle_sets(lower_ascii(data[offsets[a] : offsets[b]]), offsets[a : b + 1] - offsets[a], size)


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """In how many texts the shingles of each slot occur, over all texts.

    A task hands over rows of ``ROW_SLOTS`` counts, and Spark adds them up.
    """
    names = [f"n{k}" for k in range(ROW_SLOTS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS // ROW_SLOTS, ROW_SLOTS), np.int32)
        flat = total.ravel()
        for batch in batches:
            for shingles in _sets(batch, size):
                np.add.at(flat, (shingles & np.uint64(SLOTS - 1)).astype(np.int64), 1)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(ROW_SLOTS))], ["at", *names])

    rows = texts.select("text").mapInArrow(count, "at long, " + ", ".join(f"{name} int" for name in names))
    sums = rows.groupBy("at").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    table = np.zeros((SLOTS // ROW_SLOTS, ROW_SLOTS), np.int64)
    table[sums["at"].to_numpy()] = np.column_stack([sums[name].to_numpy() for name in names])
    return np.minimum(table.ravel(), 2**31 - 1).astype(np.int32)


def prefixes(texts: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """For each ``id``: ``size`` of its shingle set, two hashes of the whole set,
    its ``prefix`` in corpus order, and its ``signature``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, wholes, firsts, signs = [], [], [], []
            for own in _sets(batch, size):
                n = len(own)
                order = np.argsort(counts[(own & np.uint64(SLOTS - 1)).astype(np.int64)], kind="stable")
                firsts.append(own[order[: n - -(-percent * n // 100) + 1 if n else 0]].view(np.int64))
                sizes.append(n)
                scrambled = mix(own)
                wholes.append((scrambled.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(scrambled ^ np.uint64(n)), initial=np.uint64(0))))
                signs.append(signature(own))
            whole = np.array(wholes, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(whole[:, 0]), pa.array(whole[:, 1]), folded_lists(firsts, pa.int64()), folded_lists(signs, pa.int64())],
                ["id", "size", "whole1", "whole2", "prefix", "signature"],
            )

    schema = "id long, size long, whole1 long, whole2 long, prefix array<long>, signature array<long>"
    return texts.select("id", "text").mapInArrow(build, schema)


def _postings(found: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket``, ``id``, ``size``, ``members`` and ``place`` for each shingle in the prefix of
    the ``groups``, without most of those that no other text has in its prefix.

    Shingles are counted first by 40 bits of their hash, copies included. What is
    left of a shingle that only seems to be shared does no harm.
    """
    codes = found.select(F.explode("prefix").alias("code")).select(F.col("code").bitwiseAND((1 << 40) - 1).alias("code"))
    common = bit_table(codes.groupBy("code").count().where("count > 1"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefix")
            lengths, bucket = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(bucket)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            kept = np.flatnonzero(may_hold(common, bucket.view(np.uint64)))
            of_row = [batch.column(name).take(pa.array(row[kept])) for name in ("id", "size", "members")]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[kept]), *of_row, pa.array(place[kept])], ["bucket", "id", "size", "members", "place"])

    named = found.select("id", "size", "prefix").join(groups.select("id", "members"), "id").dropDuplicates(["id"])
    return named.mapInArrow(build, "bucket long, id long, size long, members long, place long")


def similar_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets are similar.

    Texts are compared in lower case (A to Z), split at white space. A text with
    fewer words than a shingle has its whole sequence as the one shingle; a null
    or empty text has none and is similar to nothing. Two documents are linked
    when the Jaccard similarity of their sets is ``percent`` / 100 or more.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable by links, its own included), ``first``
    (whether it is the document of that id) and ``text_key`` (``xxhash64`` of the text).

    Rows that repeat a ``doc_id`` are compared by their own texts. Rows without
    an id take part, and a group of only such rows has no ``component_id``.
    Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    # The number of a row may change when a lost task runs again; a hash of id and text doesn't.
    texts = documents.select("doc_id", "text", text_key().alias("text_key")).withColumn("id", F.xxhash64("doc_id", "text"))
    counts = shingle_counts(texts, shingle_words)
    found = prefixes(texts, counts, shingle_words, percent).checkpoint()
    same, alike = ["size", "whole1", "whole2"], ["size", "prefix1", "prefix2"]
    # Prefixes are the bulk of the rows, so only their hashes travel until groups are known.
    heads = found.where("size > 0").groupBy(*same).agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"), F.first(F.xxhash64("prefix")).alias("prefix1"), F.first(F.hash("prefix")).alias("prefix2")
    ).checkpoint()
    groups = heads.groupBy(*alike).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("members")).checkpoint()
    postings = _postings(found, groups)
    grouped = heads.join(groups.select(*alike, F.col("id").alias("group")), alike).select("id", "size", "signature", "group")

    def sets(ids: DataFrame) -> DataFrame:
        return shingle_table(texts, shingle_words, ids)

    components, _ = similar_components(postings, grouped, sets, percent)
    member = found.select("id", *same).distinct().join(heads.select(*same, F.col("id").alias("head")), same, "left")
    member = member.join(components.select(F.col("id").alias("head"), "component"), "head", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component", "head", "id").alias("component")
    )
    rows = texts.select("doc_id", "text_key", "id").join(member, "id").checkpoint()
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "id")).alias("head")
    heads = rows.groupBy("component").agg(first)
    return rows.join(heads, "component").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("head.doc") < NO_ID, F.col("head.doc")).alias("component_id"),
        (F.col("id") == F.col("head.id")).alias("first"),
        "text_key",
    )


def without_similar(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents with one left of every group of similar ones, all columns kept."""
    return only(documents, similar_documents(documents, shingle_words, percent).where("first"))
