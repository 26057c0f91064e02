"""Decide by its lines whether a document is worth keeping.

A linear-chain conditional random field marks every line as content or
boilerplate: how a line looks speaks for either, and neighbouring lines tend to be
of one kind. The most likely marks of a whole document are found by Viterbi
decoding, and the share of its words in content lines decides. Plain counts of
short and repetitive texts come first.

The field is learned from documents that are known to be good or bad as a whole.
All lines of a good document are content. Which lines spoil a bad one is not
known, so they are marked by the field learned so far and learned from again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.llm.arrays import WHITE, chain, folded_lists, mix, pieces, span_hashes, text_bytes, words

#: A document fails with fewer words, or with more than this percentage of its words in repeated windows of three.
LEAST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS = b"#*$%&|<>"
#: Kinds of bytes; each gives a feature of the line, the share of the bytes of its words.
KINDS = {
    "symbol": b"#*$%&|<>=+~^_\\/@{}[]",
    "shout": b"!?",
    "stop": b".,;:",
    "digit": b"0123456789",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
FEATURES = ("constant", *KINDS, "symbol_words", "short", "long_words", "ends_sentence", "repeated_line", "repeated_words")

#: Documents that the field is learned from at most, good and bad ones each.
TRAINING_DOCUMENTS = 2_000
#: Rounds of marking the lines of bad documents anew, Newton steps in each, and the ridge penalty per weight.
ROUNDS, STEPS, PENALTY = 4, 12, 1.0
#: Least share of words in content lines of a document that stays.
LEAST_CONTENT = 0.8


@dataclass
class _Lines:
    """The lines of neighbouring texts, and counts of the texts themselves."""

    features: np.ndarray
    row: np.ndarray
    words: np.ndarray
    counts: dict[str, np.ndarray] = field(default_factory=dict)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first such."""
    _, first, inverse, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return n[inverse] > 1, first[inverse] != np.arange(len(keys))


def _measure(data: np.ndarray, offsets: np.ndarray) -> _Lines:
    """Describe all lines of the texts that lie between ``offsets``."""
    rows = len(offsets) - 1
    of_rows = lambda where, weight=None: np.bincount(where, weight, rows).astype(np.int64)
    starts, ends = words(data, offsets)
    row = np.searchsorted(offsets, starts, "right") - 1
    chars = np.r_[0, np.cumsum(data & 0xC0 != 0x80)]
    texts = mix(np.arange(rows, dtype=np.uint64))
    codes = span_hashes(data, starts, ends)

    # Words in windows of three that their text holds twice.
    windows = chain(codes, 3)
    inside = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
    again = inside[_repeats(mix(windows[inside]) ^ texts[row[inside]])[0]]
    repeated = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        repeated[again + k] = True

    # A line starts with each text and after each line feed.
    feeds = np.flatnonzero(data == 0x0A)
    edges = np.sort(np.r_[offsets[:-1], feeds + 1])
    line_row = np.repeat(np.arange(rows), 1 + np.diff(np.searchsorted(feeds, offsets)))
    closes = np.minimum(np.r_[edges[1:], len(data)], offsets[line_row + 1])
    closes -= (closes > edges) & np.isin(closes - 1, feeds, assume_unique=False)
    line = np.searchsorted(edges, starts, "right") - 1
    n_words = np.bincount(line, minlength=len(edges))
    used = np.flatnonzero(n_words)
    same, later = _repeats(mix(span_hashes(data, edges[used], closes[used])) ^ texts[line_row[used]])

    size = np.maximum(np.bincount(line, ends - starts, len(edges))[used], 1)
    n = n_words[used]
    total = lambda marked: np.add.reduceat(np.r_[marked, 0], np.c_[edges[used], closes[used]].ravel())[::2] if len(used) else np.zeros(0)
    of_kind = lambda members: total(np.isin(data, np.frombuffer(members, np.uint8)).astype(np.int32))
    signs = np.r_[0, np.cumsum(np.isin(data, np.frombuffer(KINDS["symbol"] + KINDS["shout"], np.uint8)))]
    signed = np.bincount(line, signs[ends] > signs[starts], len(edges))[used]
    last = data[ends[np.searchsorted(line, used, "right") - 1] - 1] if len(used) else data[:0]
    features = np.column_stack([
        np.ones(len(used)),
        *[of_kind(members) / size for members in KINDS.values()],
        signed / n,
        n < 5,
        np.minimum(size / n / 20, 1),
        np.isin(last, np.frombuffer(b".!?:", np.uint8)),
        same,
        np.bincount(line, repeated, len(edges))[used] / n,
    ]).astype(float)
    counts = {
        "n_words": of_rows(row),
        "word_chars": of_rows(row, chars[ends] - chars[starts]),
        "n_symbols": np.diff(np.r_[0, np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))][offsets]),
        "n_dup_lines": of_rows(line_row[used], later),
        "n_repeat_words": of_rows(row, repeated),
    }
    return _Lines(features, line_row[used], n, counts)


@dataclass
class LineField:
    """A chain of two marks: ``weights`` of the features for boilerplate against
    content, and ``bond``, what two boilerplate lines in a row add."""

    weights: np.ndarray
    bond: float

    def decode(self, features: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The most likely marks of all lines, true for boilerplate, where ``row`` tells texts apart.

        Only the lead of boilerplate over content matters, so the texts advance
        together, one line of each at a time.
        """
        lead = features @ self.weights
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, np.int64)
        size = np.diff(np.r_[first, len(row)])
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        longer = lambda t: np.searchsorted(-size, -t)  # texts with more than t lines
        steps = int(size[0]) if len(size) else 0
        stays = np.zeros(len(row), dtype=bool)  # a boilerplate line here follows another one
        leaves = np.zeros(len(row), dtype=bool)  # a content line here follows boilerplate
        for t in range(1, steps):
            at = first[: longer(t)] + t
            before = lead[at - 1]
            stays[at], leaves[at] = before + self.bond > 0, before > 0
            lead[at] += np.maximum(before + self.bond, 0) - np.maximum(before, 0)
        marks = np.zeros(len(row), dtype=bool)
        ends = first + size - 1
        marks[ends] = lead[ends] > 0
        for t in range(steps - 1, 0, -1):
            at = first[: longer(t)] + t
            marks[at - 1] = np.where(marks[at], stays[at], leaves[at])
        return marks


def _fit(features: np.ndarray, row: np.ndarray, marks: np.ndarray, bound: bool = True) -> LineField:
    """The field under which each mark is likeliest given its neighbours (pseudo-likelihood);
    unless ``bound``, given its own line alone."""
    joined = np.r_[False, row[1:] == row[:-1]]
    near = np.zeros(len(row))
    near[1:] += marks[:-1] * joined[1:]
    near[:-1] += marks[1:] * joined[1:]
    known, weights = np.column_stack([features, near * bound]), np.zeros(features.shape[1] + 1)
    for _ in range(STEPS):
        chance = 1 / (1 + np.exp(-np.clip(known @ weights, -30, 30)))
        slope = known.T @ (marks - chance) - PENALTY * weights
        bend = (known * (chance * (1 - chance))[:, None]).T @ known + PENALTY * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return LineField(weights[:-1], max(0.0, float(weights[-1])))


def learn_lines(documents: DataFrame, labels: DataFrame) -> LineField:
    """Learn the field from documents (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    Takes all labels up to ``TRAINING_DOCUMENTS`` of each kind, then those whose
    hashed ids are smallest. If one of the kinds is missing, all lines are content.
    """
    rows = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    taken = [rows.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for label in (0, 1)]
    # No more than twice TRAINING_DOCUMENTS short rows, so the texts stay where they are.
    known = documents.select("doc_id", "text").join(F.broadcast(taken[0].union(taken[1])), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in pieces(offsets):
                lines = _measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                at = np.searchsorted(lines.row, np.arange(b - a + 1))
                own = [lines.features[x:y].ravel() for x, y in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("label")[a:b], folded_lists(own, pa.float64())], ["label", "features"])

    rows = known.select("label", "text").mapInArrow(describe, "label int, features array<double>").toArrow()
    lists = rows.column("features").combine_chunks()
    size = lists.value_lengths().to_numpy() // len(FEATURES)
    features = lists.flatten().to_numpy().reshape(-1, len(FEATURES))
    row, label = np.repeat(np.arange(len(size)), size), np.repeat(rows.column("label").to_numpy(), size)
    if len(np.unique(label)) < 2:
        return LineField(np.zeros(len(FEATURES)), 0.0)
    marks = label == 0
    for turn in range(ROUNDS):
        # At first all lines of a document have one mark, which says nothing about neighbours.
        found = _fit(features, row, marks, bound=turn > 0)
        marks = found.decode(features, row) & (label == 0)
        # Something spoils every bad document: at least the line that looks worst.
        looks = features @ found.weights
        worst = np.lexsort((looks, row))[np.flatnonzero(np.r_[row[1:] != row[:-1], True])]
        marks[worst] |= label[worst] == 0
    return _fit(features, row, marks)


def judge_documents(documents: DataFrame, lines: LineField, least_content: float = LEAST_CONTENT) -> DataFrame:
    """Count what speaks against each document (``doc_id``, ``text``) and decide whether it stays.

    Returns one row per input row: ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in windows of three that occur twice), ``base_failed``
    (too short or repetitive), ``content_share`` (of its words, in content lines),
    ``boilerplate`` (which of its lines with words are, counted from 0) and ``kept``.

    Null and empty texts have no words and fail. Repeated rows are judged alike.
    Other columns are ignored. A long text takes a few dozen times its size of memory.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in pieces(offsets):
                found = _measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                n, marks = found.counts["n_words"], lines.decode(found.features, found.row)
                content = np.bincount(found.row, found.words * ~marks, b - a) / np.maximum(n, 1)
                failed = (n < LEAST_WORDS) | (100 * found.counts["n_repeat_words"] > MOST_REPEATED * n)
                at = np.searchsorted(found.row, np.arange(b - a + 1))
                marked = [np.flatnonzero(marks[x:y]) for x, y in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], *map(pa.array, found.counts.values()), pa.array(failed), pa.array(content), folded_lists(marked, pa.int32()), pa.array(~failed & (content >= least_content))],
                    ["doc_id", *found.counts, "base_failed", "content_share", "boilerplate", "kept"],
                )

    schema = (
        f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, content_share double, boilerplate array<int>, kept boolean"
    )
    return documents.select("doc_id", "text").mapInArrow(judge, schema)
