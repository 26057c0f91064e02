"""Language identification with Kneser-Ney character models.

Each language gets an interpolated Kneser-Ney model over four characters,
learned from labelled texts. A text gets the language whose model has the lowest
cross-entropy per character. A background model that knows letter frequencies
but no order, and expects any letter now and then, competes with the languages;
texts that it explains nearly as well are rejected, at a level calibrated on
texts of known language.

Models keep every run of characters seen, in sorted arrays of hashes, so they
grow with the scripts and texts they learn from. A hash gives 16 bits to each
character: letters of the basic plane stay apart, the rare ones beyond it share
the plane's private area.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.llm.arrays import pieces
from cohort_engine.llm.rows import text_key

#: Characters in the longest runs of a model, and the bits of each in a hash.
ORDER = 4
BITS = 16
UNDETERMINED = "und"
#: Characters beyond which more text doesn't make a prediction surer.
EVIDENCE = 60
#: A text is rejected when its score is a thousand times lower than that of all but
#: one in a thousand of the texts of known language.
LOW_SHARE = 0.001
REJECTION_RATIO = 0.001
#: Distinct runs a task holds before it adds up their counts.
HELD_RUNS = 2_000_000
PRIVATE_AREA, PRIVATE_SIZE = 0xE000, 6400


def _last(runs: np.ndarray, count: int) -> np.ndarray:
    """The last ``count`` characters of each run."""
    return runs & np.uint64((1 << BITS * count) - 1)


def _letter(letter: str) -> int:
    """The code of the letter in lower case; 0 for what is neither a letter nor a mark on one."""
    if not letter.isalpha():
        return ord(letter) if unicodedata.category(letter)[0] == "M" else 0
    low = ord(letter.lower()[0])
    return low if low < 1 << BITS else PRIVATE_AREA + low % PRIVATE_SIZE


class Characters:
    """Turns texts into runs of ``ORDER`` characters."""

    def __init__(self) -> None:
        plane = [chr(code) for code in range(1 << BITS)]
        self._letters = np.array([_letter(c) for c in plane], np.uint16)
        self._marks = np.array([code > 0 and not c.isalpha() for c, code in zip(plane, self._letters)])

    def _fold(self, codes: np.ndarray) -> np.ndarray:
        """The letter at every code point, 0 for none; those beyond the basic plane are looked up one by one."""
        high = codes >= 1 << BITS
        low = np.where(high, 0, codes)
        folded = self._letters[low]
        if high.any():
            rare, at = np.unique(codes[high], return_inverse=True)
            folded[high] = np.array([_letter(c) if (c := chr(code)).isalpha() else 0 for code in rare], np.uint16)[at]
        marks = self._marks[low]
        if marks.any():
            # A mark counts only on a letter.
            base = np.maximum.accumulate(np.where(marks, 0, np.arange(len(codes))))
            folded[marks & ((folded[base] == 0) | marks[base])] = 0
        return folded

    def runs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the run that ends at every letter and word end of the texts, and its text's number.

        Other characters in a row count as one gap, and gaps surround each text.
        """
        codes = np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-32-le", "replace"), np.uint32)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        folded = self._fold(codes)
        keep = folded > 0
        keep[1:] |= folded[:-1] > 0
        folded, owner = folded[keep].astype(np.uint64), owner[keep]
        found = folded.copy()
        for back in range(1, ORDER):
            found[back:] |= np.where(owner[back:] == owner[:-back], folded[:-back] << np.uint64(BITS * back), np.uint64(0))
        return found, owner


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about a million bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for first, last in pieces(np.r_[0, np.cumsum(sizes, dtype=np.int64)], 1_000_000):
        yield texts[first:last].to_pylist()


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct run of the parts with the sum of its counts."""
    runs, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return runs, np.bincount(at, weights=np.concatenate([p[1] for p in parts])).astype(np.int64)


def count_runs(documents: DataFrame) -> DataFrame:
    """How often each run of characters occurs in the texts of each language, over all rows.

    ``documents`` has ``lang`` and ``text``; rows without either don't count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters, held = Characters(), defaultdict(list)

        def emptied() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                runs, counts = _added_up(parts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(counts)], ["lang", "run", "n"])
            held.clear()

        size = 0
        for batch in batches:
            langs = batch.column("lang")
            for lang in sorted(langs.unique().to_pylist()):
                for texts in _portions(batch.column("text").filter(pc.equal(langs, lang))):
                    held[lang].append(np.unique(characters.runs(texts)[0], return_counts=True))
                    size += len(held[lang][-1][0])
                    if size > HELD_RUNS:
                        held = defaultdict(list, {k: [_added_up(parts)] for k, parts in held.items()})
                        size = sum(len(parts[0][0]) for parts in held.values())
                        if size > HELD_RUNS // 2:
                            yield from emptied()
                            size = 0
        yield from emptied()

    known = documents.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """What all languages know of runs of one length: log-probabilities of their
    last characters, and the log-weights of shorter runs after each beginning."""

    runs: np.ndarray
    seen: np.ndarray
    beginnings: np.ndarray
    weights: np.ndarray


def _place(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted ones, and whether it does."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


@dataclass
class LanguageModels:
    """The models of all languages, a :class:`Level` for each length of runs, and the background's letters."""

    languages: list[str]
    levels: list[Level]
    letters: np.ndarray
    letter_logs: np.ndarray
    least_score: float = 0.0

    @classmethod
    def from_counts(cls, lang: np.ndarray, runs: np.ndarray, n: np.ndarray) -> LanguageModels:
        """Build the models from the counts of :func:`count_runs`."""
        languages = sorted(set(lang))
        letters, at = np.unique(_last(runs, 1), return_inverse=True)
        shares = np.bincount(at, weights=n) if len(n) else np.zeros(0)
        # The last entry stands for any letter that was never seen.
        background = np.append(0.9 * shares / max(shares.sum(), 1), 0) + 0.1 / (len(letters) + 1)
        models = cls(languages, [], letters, np.log(background))
        counts = [{} for _ in range(ORDER + 1)]
        for language in languages:
            mine = lang == language
            order = np.argsort(runs[mine])
            counts[ORDER][language] = runs[mine][order], n[mine][order]
            # Shorter runs count the different characters seen before them.
            for length in range(ORDER - 1, 0, -1):
                counts[length][language] = np.unique(_last(counts[length + 1][language][0], length), return_counts=True)
        if languages:
            for length in range(1, ORDER + 1):
                models._add_level(length, counts[length])
        return models

    def _add_level(self, length: int, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        """Interpolate the runs of one length with the level below."""
        runs = np.unique(np.concatenate([r for r, _ in counts.values()]))
        beginnings, begun = np.unique(runs >> np.uint64(BITS), return_inverse=True)
        shorter = self.logs(length - 1, _last(runs, length - 1))
        weights = np.zeros((len(beginnings), len(self.languages)), np.float32)
        seen = np.empty((len(runs), len(self.languages)), np.float32)
        for k, language in enumerate(self.languages):
            own, n = counts[language]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            at = np.searchsorted(runs, own)
            total = np.bincount(begun[at], weights=n, minlength=len(beginnings))
            kinds = np.bincount(begun[at], minlength=len(beginnings))
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            weights[:, k] = np.log(weight)
            seen[:, k] = weights[begun, k] + shorter[:, k]
            seen[at, k] = np.log((n - discount) / total[begun[at]] + np.exp(seen[at, k]))
        self.levels.append(Level(runs, seen, beginnings, weights))

    def logs(self, length: int, runs: np.ndarray) -> np.ndarray:
        """The log-probability of each run's last character after the others, a column per language."""
        if length == 0:
            return np.full((len(runs), len(self.languages)), -BITS * np.log(2), np.float32)
        level = self.levels[length - 1]
        at, known = _place(level.runs, runs)
        found = level.seen[at]
        new = runs[~known]
        if len(new):
            at, begun = _place(level.beginnings, new >> np.uint64(BITS))
            found[~known] = np.where(begun[:, None], level.weights[at], 0) + self.logs(length - 1, _last(new, length - 1))
        return found

    def predict(self, characters: Characters, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of its language (-1: no letter) and a score from 0 to 1."""
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        runs, owner = characters.runs(texts)
        if not len(runs) or not self.languages:
            return best, score
        held, at = np.unique(runs, return_inverse=True)
        letter, known = _place(self.letters, _last(held, 1))
        logs = np.column_stack([self.logs(ORDER, held), self.letter_logs[np.where(known, letter, -1)]])
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        length = np.diff(np.r_[starts, len(owner)])
        mean = np.add.reduceat(logs[at], starts, axis=0) / length[:, None]
        rows = owner[starts]
        best[rows] = mean[:, :-1].argmax(1)
        odds = np.exp((mean - mean.max(1, keepdims=True)) * np.minimum(length, EVIDENCE)[:, None])
        score[rows] = odds[:, :-1].max(1) / odds.sum(1)
        return best, score


def learn_languages(documents: DataFrame) -> LanguageModels:
    """Learn the models from all rows with ``lang`` and ``text`` and calibrate the rejection.

    The calibration scores the same texts and sets the lowest score accepted far
    below what they get, so that only texts unlike all languages learned are
    rejected. Only the counts and one quantile reach the driver.
    """
    counts = count_runs(documents).toPandas()
    models = LanguageModels.from_counts(counts["lang"].to_numpy(), counts["run"].to_numpy(np.int64).view(np.uint64), counts["n"].to_numpy(np.int64))
    if models.languages:
        known = documents.where("lang is not null and text is not null").select(F.lit(0).alias("doc_id"), "text")
        scored = identify_languages(known, models).where(F.col("lang_pred") != UNDETERMINED)
        low = scored.agg(F.percentile_approx("score", LOW_SHARE, 10_000)).first()[0]
        models.least_score = REJECTION_RATIO * min(0.5, low or 0.0)
    return models


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of each text.

    Returns one row per row of ``documents`` (``doc_id``, ``text``): ``doc_id``,
    ``lang_pred`` (``und`` if the text is null or has no letter, or nothing was
    learned), ``score`` (0 to 1), ``accepted`` (false for ``und`` and for scores
    under the calibrated least) and ``text_key`` (``xxhash64`` of the text).
    Other columns are ignored.
    """
    names = np.array([*models.languages, UNDETERMINED], object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters = Characters()
        for batch in batches:
            parts = [models.predict(characters, texts) for texts in _portions(batch.column("text").fill_null(""))]
            best, score = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, int) for k in (0, 1))
            accepted = (best >= 0) & (score >= models.least_score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_()), batch.column("text_key")],
                ["doc_id", "lang_pred", "score", "accepted", "text_key"],
            )

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, lang_pred string, score double, accepted boolean, text_key long"
    return documents.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(identify, schema)
