"""Score text quality from document statistics with a kernel classifier.

Random Fourier features approximate a Gaussian kernel over the statistics. A
ridge regression on them is fitted from normal equations that every partition
sums up for itself, and an isotonic curve turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.llm.arrays import folded_lists, lower_ascii, pieces, span_hashes, text_bytes, words

#: Bytes counted together; each group gives one share of the text.
GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "break": b"\n\r",
    "stop": b".",
    "comma": b",;:",
    "shout": b"!?",
    "sign": b"#$%&*@^~=+_<>/\\",
    "rule": b"|-",
    "other": b"()[]{}\"'`",
}
STATISTICS = (
    *GROUPS, "not_ascii", "log_bytes", "word_bytes", "word_bytes_spread", "distinct_words", "top_word", "repeated_pairs", "words_per_line", "distinct_lines"
)

FEATURES = 384
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SCORE_BINS = 1_000
#: Training rows that an isotonic step holds at least.
STEP_ROWS = 20


def _text_statistics(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> np.ndarray:
    lowered = lower_ascii(data)
    starts, ends = words(data, offsets)
    codes = span_hashes(lowered, starts, ends)
    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.r_[offsets[:-1], breaks + 1])
    edges = edges[edges < len(data)]
    line_codes = span_hashes(lowered, edges, np.r_[edges[1:], len(data)])
    word_at, line_at = np.searchsorted(starts, offsets), np.searchsorted(edges, offsets)
    lengths = (ends - starts).astype(float)
    out = np.zeros((len(offsets) - 1, len(STATISTICS)))
    for row in range(len(out)):
        a, b = offsets[row], offsets[row + 1]
        if a == b:
            continue
        shares = np.bincount(groups[data[a:b]], minlength=len(GROUPS) + 1) / (b - a)
        out[row, : len(shares)] = shares
        w, v = word_at[row], word_at[row + 1]
        k, m = line_at[row], line_at[row + 1]
        if w < v:
            own = codes[w:v]
            _, counts = np.unique(own, return_counts=True)
            pairs = own[1:] * np.uint64(3) + own[:-1]
            out[row, len(shares) :] = (
                np.log(b - a),
                lengths[w:v].mean(),
                lengths[w:v].std(),
                len(counts) / (v - w) ** 0.8,
                counts.max() / (v - w),
                1 - len(np.unique(pairs)) / max(1, len(pairs)),
                np.log((v - w) / max(1, m - k)),
                len(np.unique(line_codes[k:m])) / max(1, m - k),
            )
    return out


def document_statistics(documents: DataFrame) -> DataFrame:
    """The statistics of every whole text: ``doc_id`` and ``statistics``, an array
    in the order of ``STATISTICS``; all zero for null and empty texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = np.full(256, len(GROUPS), np.int64)
        for number, members in enumerate(GROUPS.values()):
            groups[list(members)] = number
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows = [_text_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], groups) for a, b in pieces(offsets)]
            values = list(np.concatenate(rows)) if rows else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), folded_lists(values, pa.float64())], ["doc_id", "statistics"])

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, statistics array<double>"
    return documents.select("doc_id", "text").mapInArrow(measure, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


@dataclass
class QualityModel:
    """A fitted classifier: scaling, random features, ridge weights and the isotonic steps."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """The random Fourier features of each row, after a constant."""
        scaled = np.clip((statistics - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(waves)), waves])

    def margin(self, statistics: np.ndarray) -> np.ndarray:
        """The ridge regression's output, about 0 for the one label and 1 for the other."""
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The calibrated chance of label 1."""
        return np.interp(self.margin(statistics), self.edges, self.chances)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` by weighted squares."""
    blocks: list[list[float]] = []
    for value, count in zip(values, counts):
        blocks.append([value, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, c, n = blocks.pop()
            u, d, m = blocks[-1]
            blocks[-1] = [(v * c + u * d) / (c + d), c + d, n + m]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit the classifier to all rows of ``labelled`` (``statistics``, ``label`` 0 or 1).

    Only sums reach the driver: means, the normal equations, and label counts by
    score bin. Rows without a label or statistics don't count; without any
    labelled row every score is 0.5.
    """
    rows = labelled.where("label is not null and statistics is not null").select("statistics", F.col("label").cast("double").alias("label"))
    size = len(STATISTICS)
    moments = rows.select(*[F.col("statistics")[k].alias(f"s{k}") for k in range(size)]).agg(
        F.count(F.lit(1)), *[F.avg(f"s{k}") for k in range(size)], *[F.stddev_pop(f"s{k}") for k in range(size)]
    ).first()
    random = np.random.default_rng(seed)
    directions, phases = random.normal(0, 1 / KERNEL_WIDTH, (size, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES)
    if not moments[0]:
        return QualityModel(np.zeros(size), np.ones(size), directions, phases, np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    model = QualityModel(
        np.array(moments[1 : size + 1], float), np.maximum(np.array(moments[size + 1 :], float), 1e-6),
        directions, phases, np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]),
    )
    wide = FEATURES + 2

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((wide, wide))
        for batch in batches:
            known = np.column_stack([model.features(_matrix(batch.column("statistics"))), batch.column("label").to_numpy()])
            total += known.T @ known
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(wide)), folded_lists(list(total), pa.float64())], ["line", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = table.column("sums").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, wide).sum(0)
        return pa.table({"line": table.column("line")[:1], "sums": folded_lists([total], pa.float64())})

    sums = rows.mapInArrow(equations, "line long, sums array<double>").groupBy("line").applyInArrow(add, "line long, sums array<double>")
    total = np.array([row.sums for row in sums.orderBy("line").collect()])
    gram, target = total[:-1, :-1], total[:-1, -1]
    model.weights = np.linalg.solve(gram + RIDGE * moments[0] / FEATURES * np.eye(len(gram)), target)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.clip(np.round((model.margin(_matrix(batch.column("statistics"))) + 0.5) * SCORE_BINS / 2), 0, SCORE_BINS)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), batch.column("label")], ["bin", "label"])

    counted = rows.mapInArrow(bins, "bin long, label double").groupBy("bin").agg(F.avg("label").alias("mean"), F.count("label").alias("n"))
    steps = np.array([(r.bin, r["mean"], r.n) for r in counted.orderBy("bin").collect()], float)
    group = np.minimum(np.cumsum(steps[:, 2]) // STEP_ROWS, steps[:, 2].sum() // STEP_ROWS - 1).astype(int)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    weight = np.add.reduceat(steps[:, 2], starts)
    mean = lambda k: np.add.reduceat(steps[:, k] * steps[:, 2], starts) / weight
    model.edges, model.chances = mean(0) * 2 / SCORE_BINS - 0.5, isotonic(mean(1), weight)
    return model


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of :func:`document_statistics`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_matrix(batch.column("statistics"))))], ["doc_id", "score"])

    return statistics.mapInArrow(score, f"doc_id {dict(statistics.dtypes)['doc_id']}, score double")
