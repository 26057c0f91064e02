"""Rearrange documents so that a model learns to fill in their middle.

A document is cut at two places into prefix, middle and suffix, and the middle
moves to the end. The places are chosen among its units (code points or words),
so the units must be counted first. Texts are therefore divided into chunks where
a rolling hash of their bytes says so, which divides equal passages alike wherever
they stand. What a chunk holds is counted once per task and looked up by its
content after that; adding up the chunks' counts then finds the chunk of a cut,
the only one that is looked into.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_engine.llm.arrays import WHITE, pieces, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where this many low bits of the rolling hash are zero, and after ``LONGEST`` bytes at the latest.
HASH_BITS, LONGEST = 10, 1 << 14
#: Bytes of chunks that a task remembers before it starts anew.
REMEMBERED = 32_000_000

_GEAR = np.random.default_rng(77).integers(0, 2**32, 256, dtype=np.uint32)


class Chunk(NamedTuple):
    """The units that begin in a chunk, and whether its first and last byte are part of a word."""

    units: int
    opens: bool
    closes: bool


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """For every byte a hash of it and the 31 bytes before: each byte's code, shifted once per byte after it."""
    out = _GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        out[reach:] += out[:-reach] << np.uint32(reach)
    return out


def _unit_starts(data: np.ndarray, unit: str, inside: bool) -> np.ndarray:
    """Where units begin; ``inside`` tells that the byte before is part of a word."""
    if unit == "character":
        return np.flatnonzero(data & 0xC0 != 0x80)
    solid = ~WHITE[data]
    return np.flatnonzero(solid & ~np.r_[inside, solid[:-1]])


class ChunkCounts:
    """Counts of the chunks seen so far, by their whole content."""

    def __init__(self, unit: str):
        self.unit, self.known, self.size = unit, {}, 0

    def of(self, chunk: bytes) -> Chunk:
        found = self.known.get(chunk)
        if found is None:
            data = np.frombuffer(chunk, np.uint8)
            words = self.unit == "word"
            found = Chunk(len(_unit_starts(data, self.unit, False)), words and not WHITE[data[0]], words and not WHITE[data[-1]])
            if self.size > REMEMBERED:
                self.known, self.size = {}, 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found


class CountedText:
    """A text whose units are counted by chunks."""

    def __init__(self, text: bytes, ends: list[int], counts: ChunkCounts):
        self.text, self.unit, self.edges = text, counts.unit, [0, *ends]
        chunks = [counts.of(text[a:b]) for a, b in zip(self.edges, ends)]
        # A word that goes on from the chunk before was counted there.
        self.inside = [False, *[a.closes for a in chunks]]
        self.before = [0, *accumulate(c.units - (c.opens and inside) for c, inside in zip(chunks, self.inside))]

    def __len__(self) -> int:
        return self.before[-1]

    def place(self, units: int) -> int:
        """The byte at which the unit after the first ``units`` begins."""
        if units in (0, len(self)):
            return len(self.text) if units else 0
        k = bisect_right(self.before, units) - 1
        chunk = np.frombuffer(self.text[self.edges[k] : self.edges[k + 1]], np.uint8)
        return self.edges[k] + int(_unit_starts(chunk, self.unit, self.inside[k])[units - self.before[k]])


def _chunk_ends(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
    """For every row the ends of its chunks, counted from the row's start."""
    cuts = np.flatnonzero(rolling_hash(data) & np.uint32((1 << HASH_BITS) - 1) == 0) + 1
    of_row = np.searchsorted(cuts, offsets, "right")
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        ends, last = [], 0
        for end in [*(cuts[of_row[row] : of_row[row + 1]] - a).tolist(), b - a]:
            ends += range(last + LONGEST, end, LONGEST)
            if end > last:
                ends.append(end)
            last = end
        yield ends


def fill_in_middle(documents: DataFrame, unit: str = "character", seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Cut every document (``doc_id``, ``text``) into prefix, middle and suffix and put the middle last.

    ``unit`` is ``character`` (a code point) or ``word`` (with the white space after
    it). Both cuts are drawn by a hash of ``seed`` and the id, as is the ``form``:
    ``plain`` percent of the documents stay as they are, and ``suffix_first`` percent
    of the others have their suffix before their prefix (``spm``, else ``psm``).
    Returns one row per input row: ``doc_id``, ``n`` (its units), ``form``,
    ``prefix_units``, ``middle_units`` (null if plain) and ``output``, the parts
    after the marks ``<P>``, ``<S>`` and ``<M>``. :func:`restored_text` undoes it.

    Null and empty texts and those that contain a mark stay plain. Rows that repeat
    an id are cut at the same places if their texts are equal. Rows without an id
    share one draw. Other columns are ignored. A long text takes a few times its
    size of memory while it is hashed.
    """
    if unit not in ("character", "word"):
        raise ValueError(f"no such unit: {unit}")
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def arrange(doc_id: int | None, counted: CountedText) -> tuple[int, str, int | None, int | None, bytes]:
        text, n = counted.text, len(counted)
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        first, second, whether, how = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        if not text or whether % 100 >= 100 - plain or any(m in text for m in marks):
            return n, "plain", None, None, text
        low, high = sorted((first % (n + 1), second % (n + 1)))
        a, b = counted.place(low), counted.place(high)
        p, s, m = marks[0] + text[:a], marks[1] + text[b:], marks[2] + text[a:b]
        form = "spm" if how % 100 < suffix_first else "psm"
        return n, form, low, high - low, (s + p if form == "spm" else p + s) + m

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts(unit)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in pieces(offsets):
                own, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                text = own.tobytes()
                ids = batch.column("doc_id")[a:b]
                rows = [
                    arrange(doc_id, CountedText(text[x:y], ends, counts))
                    for doc_id, x, y, ends in zip(ids.to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), _chunk_ends(own, bounds))
                ]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_units", "middle_units", "output"],
                )

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, n long, form string, prefix_units long, middle_units long, output string"
    return documents.select("doc_id", "text").mapInArrow(build, schema)


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    in_order = F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1]))
    return F.coalesce(in_order, output)
