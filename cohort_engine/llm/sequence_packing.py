"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are tokenised and cut into pieces. The pieces of a chunk go into
sequences by best fit, and local search then moves and exchanges pieces between
sequences that aren't full, so that some fill up and others run empty. Pieces of
sequences still not full after that are packed again together with those of
other chunks, level by level, so that hardly any room is left in the whole
corpus. Where packing again doesn't help, as with many pieces longer than half a
sequence, only the emptiest sequences go on. So no task ever handles much more
than a chunk of piece lengths.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.storage import ensure_checkpoint_dir

CAPACITY = 4096
SEPARATOR = 1
#: Pieces packed together, about.
CHUNK = 50_000
#: Where packing again doesn't help, one of so many sequences with room goes to the next level.
ONE_OF = 32
#: Room at which a sequence counts as full before the last level.
SLACK = 4
#: Distinct words whose ids a worker remembers.
REMEMBERED = 400_000


class WordTokenizer:
    """Token ids of whole texts for a byte-pair tokenizer that drops white space.

    Texts repeat their words, so ids are remembered per word. A new word in Latin
    script is split as the tokenizer's own pattern splits it, and the parts go
    straight to its merge model; any other word goes through the whole tokenizer.
    """

    _LATIN = re.compile("[!-~\u00a1-\u024f]+")
    _PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        rest = [b for b in range(256) if b not in plain]
        # The printable character that byte-level vocabularies write for each byte.
        self._letters = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) > REMEMBERED:
                self._parts.clear()
            written = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
            ids = self._parts[part] = np.array([token.id for token in self._model.tokenize(written)], "<u4").tobytes()
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._LATIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self._part, self._PARTS.findall(text.lower())))
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian 32-bit numbers."""
        words, known = text.split(), self._known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self._word(word)
            return b"".join([known[w] for w in words])


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its ids and the separator after them, cut into pieces of
    ``capacity`` ids if it is longer than that. A null text counts as empty and
    gives the separator alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(tokenizer_path)
        end, step = np.array([separator], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            texts = batch.column("text").fill_null("").cast(pa.binary())
            for row, text in enumerate(texts):
                ids = tokenizer.ids(text.as_py()) + end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start : start + step]
                    rows.append((row, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1], pa.int32()), *map(pa.array, columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put the pieces, longest first, each into the fullest bin that has room; returns bins of positions."""
    bins: list[list[int]] = []
    open_bins: dict[int, list[int]] = defaultdict(list)
    rooms: list[int] = []
    for position in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[position])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            number = open_bins[room].pop()
            if not open_bins[room]:
                del rooms[at]
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(position)
        if left := room - length:
            if not open_bins[left]:
                insort(rooms, left)
            open_bins[left].append(number)
    return bins


def exchange(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search over the bins that aren't full.

    Each step takes the emptiest bin and the fullest of the others and either
    moves a piece over, exchanges one piece for a longer one, or one for two,
    whichever leaves the receiving bin fullest. Every step increases the sum of
    squared fills, so the search ends; bins that run empty are dropped.
    """
    fill = [int(lengths[b].sum()) for b in bins]
    full = [b for b, f in zip(bins, fill) if f == capacity]
    rest = sorted(((f, b) for b, f in zip(bins, fill) if f < capacity), key=lambda x: x[0])
    changed = True
    while changed:
        changed = False
        low, high = 0, len(rest) - 1
        while low < high:
            donor_fill, donor = rest[low]
            taker_fill, taker = rest[high]
            room = capacity - taker_fill
            best, move = 0, None
            donor_sizes = sorted((int(lengths[p]), p) for p in donor)
            for size, piece in donor_sizes:
                if best < size <= room:
                    best, move = size, ([piece], [])
            singles = [s for s, _ in donor_sizes]
            for p in taker:
                out = int(lengths[p])
                at = bisect_left(singles, out + room + 1) - 1
                if at >= 0 and singles[at] - out > best:
                    best, move = singles[at] - out, ([donor_sizes[at][1]], [p])
                for k, (size, piece) in enumerate(donor_sizes):
                    at = bisect_left(singles, out + room - size + 1, 0, k) - 1
                    if at >= 0 and size + singles[at] - out > best:
                        best, move = size + singles[at] - out, ([piece, donor_sizes[at][1]], [p])
            # Filling the taker raises the squared fills only if it is at least as full as the donor.
            if move and taker_fill + best > donor_fill:
                given, returned = move
                taker[:] = [p for p in taker if p not in returned] + given
                donor[:] = [p for p in donor if p not in given] + returned
                rest[low], rest[high] = (donor_fill - best, donor), (taker_fill + best, taker)
                changed = True
                if not donor:
                    low += 1
                if taker_fill + best == capacity:
                    high -= 1
            else:
                high -= 1
        full += [b for f, b in rest if f == capacity]
        rest = sorted(((f, b) for f, b in rest if 0 < f < capacity), key=lambda x: x[0])
    return full + [b for _, b in rest]


def _chunk_packer(capacity: int, one_of: int) -> Callable[[pa.Table], pa.Table]:
    return lambda table: _pack_chunk(table, capacity, one_of)


def _pack_chunk(table: pa.Table, capacity: int, one_of: int) -> pa.Table:
    """Pack one chunk. Of the bins with room, the emptiest, one of ``one_of``, get no
    sequence yet, so that their pieces are packed again; none if it is 0."""
    lengths = table.column("length").to_numpy()
    bins = exchange(best_fit(lengths, capacity), lengths, capacity)
    fill = np.array([lengths[b].sum() for b in bins])
    roomy = np.flatnonzero(fill < capacity - SLACK)
    waiting = roomy[np.argsort(fill[roomy], kind="stable")][: len(roomy) // one_of if one_of else 0]
    sequence, offset = np.full(len(lengths), -1, np.int64), np.zeros(len(lengths), np.int64)
    chunk = int(table.column("chunk")[0].as_py())
    for number in np.setdiff1d(np.arange(len(bins)), waiting).tolist():
        members = bins[number]
        sizes = lengths[members]
        sequence[members] = (chunk << 24) + number
        offset[members] = np.cumsum(sizes) - sizes
    return pa.table({"key": table.column("key"), "length": table.column("length"), "sequence": sequence, "offset": offset})


def pack(pieces: DataFrame, capacity: int = CAPACITY, chunk: int = CHUNK, one_of: int = ONE_OF) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a ``length`` of 1 to ``capacity``; its other columns are
    kept. Within a sequence the pieces lie without gaps from offset 0, and no
    sequence is longer than ``capacity``. An empty table stays empty.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    keyed = pieces.withColumn("key", F.monotonically_increasing_id()).checkpoint()
    todo, count, before, done, level = keyed.select("key", "length"), keyed.count(), None, None, 0
    while done is None or count:
        chunks = max(1, -(-count // chunk))
        helped = before is None or 2 * count < before
        dealt = todo.withColumn("chunk", F.pmod(F.xxhash64("key", F.lit(level)), F.lit(chunks)))
        packed = dealt.groupBy("chunk").applyInArrow(
            _chunk_packer(capacity, 0 if chunks == 1 else 1 if helped else one_of), "key long, length long, sequence long, offset long"
        ).checkpoint()
        placed = packed.where("sequence >= 0").select("key", (F.lit(level << 56) + F.col("sequence")).alias("sequence_id"), "offset")
        done = placed if done is None else done.union(placed)
        todo, before, level = packed.where("sequence < 0").select("key", "length"), count, level + 1
        count = todo.count()
    return keyed.join(done, "key").drop("key")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """Tokenise ``documents`` (``doc_id``, ``text``) and pack all of them.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``. Every row is packed, repeated
    ones and those without an id included; other columns are ignored.
    """
    return pack(token_pieces(documents, tokenizer_path, capacity, separator), capacity)
