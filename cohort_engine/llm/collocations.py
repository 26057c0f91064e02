"""Phrases whose words occur together more often than apart, per language.

Phrases are counted in a suffix tree over words that is cut off below the longest
phrase. The tree never exists as a whole. Each position of the corpus gives a
leaf, the words that follow it; equal leaves are added up inside a task. The
leaves are then sorted and dealt into groups of neighbouring word prefixes that
each fit a budget, so a prefix common enough to exceed it spans several groups.
Every group builds its own subtree in one pass over its sorted leaves: a phrase
occurs as often as all leaves below it. Only the phrases on a group's two edges
can continue in a neighbour, and their parts are added up at the end.

A phrase is never more frequent than a part of it, so words are counted first, then
pairs of frequent words, and leaves end before the first pair that is too rare.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_engine.llm.arrays import lower_ascii, mix, span_hashes, spans, text_bytes, words
from cohort_engine.llm.bit_tables import bit_table, may_hold
from cohort_engine.storage import workspace_root

#: Bytes that end a piece of text, which no phrase crosses, and those that end a word.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[0x20, 0x09]] = True

#: Bytes of text counted at a time, and leaves that a group holds at most on average.
BLOCK, GROUP_LEAVES = 2_000_000, 2_000_000


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    """A code for the language of each row, unlike that of an equal word."""
    names, offsets = text_bytes(batch.column("lang"))
    return mix(span_hashes(names, offsets[:-1], offsets[1:]))


_STEP = np.uint64(0x2545F4914F6CDD1D)


class _Block:
    """The words of neighbouring texts: their codes, languages and pieces."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = lower_ascii(data)
        self.starts, self.ends = words(self.data, offsets, WORD_ENDS)
        self.row = np.searchsorted(offsets, self.starts, "right") - 1
        self.piece = np.cumsum(PIECE_ENDS[data])[self.starts] + self.row
        self.codes = mix(span_hashes(self.data, self.starts, self.ends) ^ languages[self.row])

    def pairs(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that the next word of the piece follows, both frequent, and a code of 40 bits for each such pair."""
        usual = may_hold(known, self.codes)
        at = np.flatnonzero(usual[1:] & usual[:-1] & (self.piece[1:] == self.piece[:-1]))
        return at, mix(self.codes[at] * _STEP + self.codes[at + 1]) & np.uint64((1 << 40) - 1)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[_Block, int]]:
    """The batch in blocks that end where a piece ends, each with its first row."""
    data, offsets = text_bytes(batch.column("text"))
    languages = _languages(batch)
    first = 0
    while first < len(data):
        last = min(first + BLOCK, len(data))
        while last < len(data):
            ends = np.flatnonzero(PIECE_ENDS[data[last : last + BLOCK]])
            text_end = offsets[np.searchsorted(offsets, last)]
            last = min(text_end, last + (int(ends[0]) + 1 if len(ends) else BLOCK))
            if len(ends) or last == text_end:
                break
        rows = slice(np.searchsorted(offsets, first, "right"), np.searchsorted(offsets, last))
        inner = np.r_[first, offsets[rows], last] - first
        yield _Block(data[first:last], inner, languages[rows.start - 1 :]), rows.start - 1
        first = last


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (a word), ``code`` and ``f``, its occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row in _blocks(batch):
                codes, at, n = np.unique(block.codes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(block.row[at] + row)), spans(block.data, block.starts[at], block.ends[at]), pa.array(codes.view(np.int64)), pa.array(n)],
                    ["lang", "phrase", "code", "f"],
                )

    found = texts.mapInArrow(count, "lang string, phrase string, code long, f long")
    return found.groupBy("lang", "phrase").agg(F.first("code").alias("code"), F.sum("f").alias("f"))


def _frequent_pairs(texts: DataFrame, known: np.ndarray, least: int) -> DataFrame:
    """The ``code`` of every pair of words that occurs ``least`` times or more; a few rarer ones may share it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in _blocks(batch):
                codes, n = np.unique(block.pairs(known)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "f"])

    return texts.mapInArrow(count, "code long, f long").groupBy("code").agg(F.sum("f").alias("f")).where(F.col("f") >= least).select("code")


def _leaves(texts: DataFrame, known: np.ndarray, pairs: np.ndarray, longest: int) -> DataFrame:
    """``lang``, ``leaf`` (up to ``longest`` words in frequent pairs, a space after each) and its occurrences ``f``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row in _blocks(batch):
                size = len(block.codes)
                at, codes = block.pairs(known)
                follows = np.zeros(size + longest, dtype=bool)
                follows[at] = may_hold(pairs, codes)
                depth, open_ = np.ones(size, np.int64), np.ones(size, dtype=bool)
                leaf = block.codes.copy()
                for k in range(1, longest):
                    open_ &= follows[k - 1 : k - 1 + size]
                    at = np.flatnonzero(open_)
                    leaf[at] = mix(leaf[at] * _STEP + block.codes[at + k])
                    depth[at] += 1
                at = np.flatnonzero(depth > 1)
                _, one, n = np.unique(leaf[at], return_index=True, return_counts=True)
                at = at[one]
                # The words once more, with a single space after each.
                lengths = block.ends - block.starts + 1
                ends = np.cumsum(lengths)
                text = block.data[np.minimum(np.arange(ends[-1] if len(ends) else 0) + np.repeat(block.starts - ends + lengths, lengths), len(block.data) - 1)]
                text[ends - 1] = 0x20
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(block.row[at] + row)), spans(text, (ends - lengths)[at], ends[at + depth[at] - 1]), pa.array(n)], ["lang", "leaf", "f"]
                )

    return texts.mapInArrow(build, "lang string, leaf string, f long")


def _subtrees(leaves: DataFrame, least: int, longest: int) -> DataFrame:
    """The phrases of two or more words above sorted leaves: ``lang``, ``phrase``, ``f``.

    Phrases rarer than ``least`` are left out, but for those on the edges of a group.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per depth, the phrase that the next leaves may continue, and whether it began the group.
        last: dict[int, tuple[tuple[str, str], int, bool]] = {}
        for batch in batches:
            found: list[tuple[tuple[str, str], int]] = []
            data, offsets = text_bytes(batch.column("leaf"))
            languages = _languages(batch)
            n = batch.column("f").to_numpy()
            gaps = np.flatnonzero(data == 0x20)
            first_gap = np.searchsorted(gaps, offsets)
            for depth in range(2, longest + 1):
                rows = np.flatnonzero(np.diff(first_gap) >= depth)
                if not len(rows):
                    continue
                ends = gaps[first_gap[rows] + depth - 1]
                codes = span_hashes(data, offsets[rows], ends) ^ languages[rows]
                runs = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
                totals = np.add.reduceat(n[rows], runs)
                name = lambda k: (batch.column("lang")[int(rows[runs[k]])].as_py(), data[offsets[rows[runs[k]]] : ends[runs[k]]].tobytes().decode())
                begins = depth not in last
                if not begins:
                    phrase, total, edge = last[depth]
                    if phrase == name(0):
                        totals[0] += total
                        begins = edge
                    elif edge or total >= least:
                        found.append((phrase, total))
                if len(runs) > 1:
                    if begins or totals[0] >= least:
                        found.append((name(0), int(totals[0])))
                    found += [(name(k), int(totals[k])) for k in (np.flatnonzero(totals[1:-1] >= least) + 1).tolist()]
                    begins = False
                last[depth] = (name(-1), int(totals[-1]), begins)
            yield _phrases(found)
        yield _phrases([(phrase, total) for phrase, total, _ in last.values()])

    return leaves.mapInArrow(build, "lang string, phrase string, f long")


def _phrases(found: list[tuple[tuple[str, str], int]]) -> pa.RecordBatch:
    lang, phrase, f = [k[0] for k, _ in found], [k[1] for k, _ in found], [n for _, n in found]
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.string()), pa.array(f, pa.int64())], ["lang", "phrase", "f"])


def phrase_counts(documents: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """Count words and phrases of ``documents`` (``lang``, ``text``) within their pieces.

    Texts are lower-cased (A to Z), split into pieces at ``. , ; : ! ?`` and line
    ends, and into words at spaces and tabs. Returns ``(lang, phrase, f)`` for all
    phrases of up to ``longest`` words that occur ``least`` times or more, and
    ``(lang, n)``, the number of all words. A null language counts as ``und``.
    """
    spark = documents.sparkSession
    folder = f"{workspace_root(spark)}/collocations/{uuid.uuid4().hex}"

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    single = written(_word_counts(texts), "words")
    frequent = single.where(F.col("f") >= least)
    known = bit_table(frequent.select("code"))
    pairs = bit_table(written(_frequent_pairs(texts, known, least), "pairs"))
    leaves = written(_leaves(texts, known, pairs, longest), "leaves")
    groups = leaves.count() // GROUP_LEAVES + 1
    dealt = leaves.repartitionByRange(groups, "lang", "leaf").sortWithinPartitions("lang", "leaf")
    longer = _subtrees(dealt, least, longest).groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return written(frequent.select("lang", "phrase", "f").unionByName(longer), "phrases"), single.groupBy("lang").agg(F.sum("f").alias("n"))


def _part(first: Column, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, ``least`` or more,
    is cut where that lowers its score most. With ``l`` and ``r`` occurrences of
    the two parts, the score is ``2000000 * a / (l + r)``, rounded down. A phrase
    is dropped if a longer one around it occurs at least ``covered`` percent as
    often. Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the language) and ``score``.

    Null and empty texts hold no words, repeated rows count each time, and an
    empty table gives no phrases. Ids and other columns are ignored. Long texts
    are read in blocks that end where a piece ends.
    """
    counts, sizes = phrase_counts(documents, least, longest)
    many = F.split("phrase", " ")
    candidates = counts.withColumn("words", many).where(F.size("words") > 1).withColumnRenamed("f", "a")

    # Products may pass 64 bits, so they are decimals, and ``div`` divides them exactly.
    cut = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    side = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    scored = cut.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    scored = scored.withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    size = F.explode(F.sequence(F.lit(2), F.size("words") - 1))
    inner = candidates.where(F.size("words") > 2).select("lang", "a", "words", size.alias("size"))
    inner = inner.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    around = inner.select("lang", _part(F.col("at"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    is_covered = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {covered} * cast(a as decimal(20, 0))")
    kept = weakest.join(around, ["lang", "phrase"], "left").where(~F.coalesce(is_covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
