"""Remove passages that an earlier document already holds, byte for byte.

Every string of a given length is assigned to an anchor, the smallest hash among
the short strings inside it, so equal strings always meet under the same anchor.
Neighbouring strings mostly share their anchor; the stretch of text that they
cover is a segment. Documents are dealt into shares of some megabytes. The shares
first exchange bare anchors, and then only the segments whose anchor several
documents have.

Where such segments meet, their Burrows-Wheeler transform is
built and explored breadth first: intervals of strings with a common prefix are
extended backwards by one character at a time, which finds the common prefix
lengths of neighbours in increasing order. The search ends at the length asked
for. What lies between the boundaries found until then are the groups of equal
strings, and each group's smallest document keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.llm.arrays import mix, pieces, span_hashes, text_bytes
from cohort_engine.llm.rows import NO_ID

#: Bytes that a removed string has at least, and bytes of the strings hashed for anchors.
LEAST_BYTES, ANCHOR_BYTES = 50, 16
#: Shares of the documents, and buckets of anchors, for each shuffle partition.
SHARES, BUCKETS = 2, 1
#: Bytes of segments, about, that one transform holds; small ones stay in a processor's cache.
TRANSFORM_BYTES = 200_000
#: Ends every segment in a transform; no UTF-8 text holds this byte.
SEPARATOR = 0xFF

#: What travels with each segment: its anchor's upper half, its document's id and
#: place in its share, and where it lies there.
_COLUMNS = (("anchor", np.uint32), ("id", np.int64), ("row", np.int32), ("start", np.int64), ("length", np.int32))


def next_eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position of ``data`` on, read as a ring, as a number."""
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | np.roll(data, -k)
    return key


def sorted_rotations(key: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` or more bytes that follow, given those of :func:`next_eight`."""
    size, reach = len(key), 8
    while True:
        order = np.argsort(key)
        if reach >= depth:
            return order
        ordered = key[order]
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]], dtype=np.uint64)
        key = (rank << np.uint64(32)) | np.roll(rank, -reach)
        reach *= 2


def equal_string_groups(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the positions of ``data``, read as a ring, by the ``length`` bytes that follow.

    Returns the positions in the order of their suffixes, and where each group
    starts in that order. Boundaries between groups come from extending prefix
    intervals backwards on the Burrows-Wheeler transform, shortest prefixes first.
    The intervals of eight-byte prefixes, where it begins, are read off the sorted
    order. ``length`` is at least eight.
    """
    size, eight = len(data), next_eight(data)
    order = sorted_rotations(eight, length)
    before = data[order - 1]
    by_byte = np.argsort(before, kind="stable")
    back = np.empty(size, np.int64)
    back[by_byte] = np.arange(size)
    previous, following = np.full(size, -1, np.int32), np.full(size, size, np.int32)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]

    eight = eight[order]
    change = eight[1:] ^ eight[:-1]
    boundary = np.ones(size + 1, bool)
    boundary[1:-1] = change != 0
    edges = np.flatnonzero(boundary)
    # Like every later step, this one goes on with intervals whose end it is the first to find.
    found_now = np.r_[change[edges[1:-1] - 1] < 256, True]
    low, high = edges[:-1][found_now], edges[1:][found_now]
    for _ in range(8, length):
        if not len(low):
            break
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        place = np.arange(len(owner)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        # The first and the last place of each byte in an interval bound the interval of the longer prefix.
        first, last = previous[place] < low[owner], following[place] >= high[owner]
        low = np.sort(owner[first] * size + back[place[first]]) % size
        high = np.sort(owner[last] * size + back[place[last]]) % size + 1
        fresh = ~boundary[high]
        low, high = low[fresh], high[fresh]
        boundary[high] = True
    return order, np.flatnonzero(boundary[:-1])


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _segments(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row, start and length of the segments that hold every string of ``least`` bytes."""
    none = np.zeros(0, np.int64)
    if len(data) < least:
        return none.astype(np.uint64), none, none, none
    hashes, reach, factor = data.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while reach < ANCHOR_BYTES:
        joined = hashes[: len(hashes) - reach] * np.uint64(factor)
        joined += hashes[reach:]
        hashes, reach, factor = joined, reach * 2, factor * factor % 2**64
    hashes = mix(hashes)
    count, reach = least - ANCHOR_BYTES + 1, 1
    while reach < count:
        step = min(reach, count - reach)
        hashes = np.minimum(hashes[: len(hashes) - step], hashes[step:])
        reach += step
    # hashes[i] is now the anchor of the string that starts at i.
    fits = np.zeros(len(data) + 1, np.int32)
    lengths = np.diff(offsets)
    long = lengths >= least
    np.add.at(fits, offsets[:-1][long], 1)
    np.add.at(fits, offsets[:-1][long] + lengths[long] - least + 1, -1)
    inside = np.cumsum(fits[: len(hashes)]) > 0
    begins = inside.copy()
    begins[1:] &= (hashes[1:] != hashes[:-1]) | ~inside[:-1]
    begins[offsets[:-1][long]] = True
    starts = np.flatnonzero(begins)
    ends = np.r_[starts[1:], len(hashes)]
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(ends, offsets[rows + 1] - least + 1)
    return hashes[starts], rows, starts, ends - starts + least - 1


def _group_heads(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal keys together, and where each key starts in it."""
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(key) else np.zeros(0, np.int64)


def _least_of_group(key: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every row the smallest value among the rows of the same key."""
    order, heads = _group_heads(key)
    out = np.empty_like(values)
    if len(key):
        out[order] = np.repeat(np.minimum.reduceat(values[order], heads), np.diff(np.r_[heads, len(key)]))
    return out


def _in_order(table: pa.Table) -> pa.Table:
    """The texts of a share in an order that doesn't depend on how they arrived."""
    return table.sort_by([("id", "ascending"), ("mark", "ascending")])


def _by_bucket(anchor: np.ndarray, buckets: int) -> np.ndarray:
    return (anchor % np.uint64(buckets)).astype(np.int32)


def _edges(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start, and the end."""
    new = np.zeros(len(keys[0]) + 1, bool)
    new[[0, -1]] = True
    for key in keys:
        new[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _share_segments(table: pa.Table, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Bytes of a part of the share, then anchor, id, row, start there, start in the text and length of its segments."""
    data, offsets = text_bytes(table.column("text"))
    ids = table.column("id").to_numpy()
    for a, b in pieces(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        anchor, row, start, length = _segments(part, own, least)
        yield part, anchor, ids[a:b][row], row + a, start, start - own[row], length


def _announce(table: pa.Table, least: int, buckets: int) -> pa.Table:
    """The distinct anchors of a share by bucket, and which of them several of its documents have."""
    found = [(p[1], p[2]) for p in _share_segments(_in_order(table), least)]
    anchor, owner = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    order, heads = _group_heads(anchor)
    several = np.minimum.reduceat(owner[order], heads) < np.maximum.reduceat(owner[order], heads) if len(heads) else heads > 0
    anchor = anchor[order][heads]
    bucket = _by_bucket(anchor, buckets)
    order = np.argsort(bucket, kind="stable")
    bucket, anchor, several = bucket[order], anchor[order], several[order]
    edges = _edges(bucket) if len(bucket) else np.zeros(1, int)
    upper = (anchor >> np.uint64(32)).astype(np.uint32)
    cut = lambda values: pa.array([values[x:z].tobytes() for x, z in zip(edges[:-1], edges[1:])], pa.binary())
    return pa.table({
        "bucket": pa.array(bucket[edges[:-1]]), "share": pa.array(np.full(len(edges) - 1, table.column("share")[0].as_py(), np.int32)),
        "anchors": cut(upper), "several": cut(several),
    })


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each share the anchors of this bucket that more than one document has."""
    anchors = [np.frombuffer(x, np.uint32) for x in table.column("anchors").to_pylist()]
    anchor = np.concatenate(anchors)
    several = np.frombuffer(b"".join(table.column("several").to_pylist()), bool)
    order, heads = _group_heads(anchor)
    counts = np.diff(np.r_[heads, len(anchor)])
    meets = np.empty(len(anchor), bool)
    meets[order] = np.repeat((counts > 1) | np.logical_or.reduceat(several[order], heads), counts)
    bounds = np.cumsum([0, *map(len, anchors)])
    chosen = [anchor[x:z][meets[x:z]].tobytes() for x, z in zip(bounds[:-1], bounds[1:])]
    return pa.table({"share": table.column("share"), "bucket": table.column("bucket"), "anchors": pa.array(chosen, pa.binary())})


def _send(table: pa.Table, shared: pa.Table, least: int, buckets: int) -> pa.Table:
    """The segments of a share whose anchors other documents have, packed by bucket.

    Of segments that repeat in the share, only the smallest document's goes on;
    the others are settled and pass as removed spans.
    """
    wanted = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [
        np.frombuffer(x, np.uint32).astype(np.uint64) | np.uint64(b << 32) for x, b in zip(shared.column("anchors").to_pylist(), shared.column("bucket").to_pylist())
    ]))
    pack, rows = zstandard.ZstdCompressor(level=3).compress, []
    for data, anchor, owner, row, at, start, length in _share_segments(_in_order(table), least) if len(table) and len(wanted) else ():
        bucket = _by_bucket(anchor, buckets)
        name = (anchor >> np.uint64(32)) | (bucket.astype(np.uint64) << np.uint64(32))
        chosen = wanted[np.minimum(np.searchsorted(wanted, name), len(wanted) - 1)] == name
        anchor, owner, row, at, start, length, bucket = (c[chosen] for c in (anchor, owner, row, at, start, length, bucket))
        if not len(anchor):
            continue
        settled = _least_of_group(span_hashes(data, at, at + length) ^ anchor, owner) < owner
        order = np.lexsort((settled, bucket))
        values = {"anchor": anchor >> np.uint64(32), "id": owner, "row": row, "start": start, "length": length}
        columns = [values[name][order].astype(kind) for name, kind in _COLUMNS]
        bucket, settled, at, length = bucket[order], settled[order], at[order], length[order]
        edges = _edges(bucket)
        for x, z in zip(edges[:-1], edges[1:]):
            y = z - int(settled[x:z].sum())
            head = [c[x:z].tobytes() for c in columns]
            rows.append((int(bucket[x]), int(z - x), int(y - x), pack(b"".join([*head, data[_spread(at[x:y], length[x:y])].tobytes()]))))
    share = table.column("share")[0].as_py() if rows else 0
    columns = zip(*rows) if rows else [()] * 4
    table = pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["bucket", "n", "open", "packed"])
    return table.append_column("share", pa.array(np.full(len(rows), share, np.int32)))


def _repeats(
    own: np.ndarray, anchor: np.ndarray, owner: np.ndarray, row: np.ndarray, start: np.ndarray, length: np.ndarray, share: np.ndarray, least: int
) -> tuple[np.ndarray, ...]:
    """Share, row, begin and end of what the segments (bytes in ``own``) repeat from smaller documents."""
    at = np.cumsum(length) - length
    # Equal segments stand in the transform once, for the smallest of their documents.
    order, heads = _group_heads(span_hashes(own, at, at + length) ^ anchor)
    kind = np.empty(len(order), np.int64)
    kind[order] = np.repeat(np.arange(len(heads)), np.diff(np.r_[heads, len(order)]))
    one = order[heads]
    first_owner = np.minimum.reduceat(owner[order], heads)
    size = length[one] + 1
    begin = np.cumsum(size) - size
    text = np.full(int(size.sum()), SEPARATOR, np.uint8)
    text[_spread(begin, length[one])] = own[_spread(at[one], length[one])]

    strings = length[one] - least + 1
    holder = np.full(len(text), NO_ID)
    holder[_spread(begin, strings)] = np.repeat(first_owner, strings)
    suffixes, groups = equal_string_groups(text, least)
    earliest = np.empty(len(text), np.int64)
    earliest[suffixes] = np.repeat(np.minimum.reduceat(holder[suffixes], groups), np.diff(np.r_[groups, len(text)]))

    strings = length - least + 1
    segment = np.repeat(np.arange(len(owner)), strings)
    gone = earliest[_spread(begin[kind], strings)] < owner[segment]
    place = _spread(start, strings)
    apart = segment[1:] != segment[:-1]
    opens = gone & np.r_[True, ~gone[:-1] | apart]
    closes = gone & np.r_[~gone[1:] | apart, True]
    held = segment[opens]
    return share[held], row[held], place[opens], place[closes] + least


def _meet(table: pa.Table, least: int) -> pa.Table:
    """The spans to remove among the segments of one bucket, packed by share."""
    unpack = zstandard.ZstdDecompressor().decompress
    parts: list[list[np.ndarray]] = []
    settled: list[list[np.ndarray]] = []
    for n, n_open, packed, share in zip(*(table.column(c).to_pylist() for c in ("n", "open", "packed", "share"))):
        raw, at, columns = unpack(packed), 0, []
        for _, kind in _COLUMNS:
            columns.append(np.frombuffer(raw, kind, n, at))
            at += n * np.dtype(kind).itemsize
        columns.append(np.full(n, share, np.int32))
        parts.append([c[:n_open] for c in columns] + [np.frombuffer(raw, np.uint8, -1, at)])
        settled.append([c[n_open:] for c in columns])
    anchor, owner, row, start, length, share = (np.concatenate([p[k] for p in parts]) for k in range(6))
    length = length.astype(np.int64)
    own = np.concatenate([p[6] for p in parts])
    at = np.cumsum(length) - length
    done = [np.concatenate([s[k] for s in settled]) for k in range(6)]
    spans = [(done[5], done[2], done[3], done[3] + done[4])]
    # Equal strings have equal anchors, so each slice of the anchors is complete in itself.
    slices = max(1, int(length.sum()) // TRANSFORM_BYTES)
    number = mix(anchor.astype(np.uint64)) % np.uint64(slices)
    by_slice = np.argsort(number, kind="stable")
    edges = _edges(number[by_slice]) if len(anchor) else [0]
    for x, z in zip(edges[:-1], edges[1:]):
        one = by_slice[x:z]
        segments = own[_spread(at[one], length[one])]
        spans.append(_repeats(segments, *(c[one] for c in (anchor, owner, row, start, length, share)), least))
    share, *values = (np.concatenate([s[k] for s in spans]).astype(np.int64) for k in range(4))
    order = np.lexsort((values[0], share))
    share, edges = share[order], _edges(share[order]) if len(share) else np.zeros(1, int)
    packed = [np.array([v[order[x:z]] for v in values]).tobytes() for x, z in zip(edges[:-1], edges[1:])]
    return pa.table({"share": pa.array(share[edges[:-1]].astype(np.int32)), "spans": pa.array(packed, pa.binary())})


def _union(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the spans cover together."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, begins[1:] > ends[:-1]]
    return begins[new], ends[np.r_[new[1:], True]]


def _cut(table: pa.Table, found: pa.Table) -> pa.Table:
    """The texts of a share without the spans found for them."""
    table = _in_order(table)
    data, offsets = text_bytes(table.column("text"))
    spans = [np.frombuffer(x, np.int64).reshape(3, -1) for x in found.column("spans").to_pylist()]
    row, begins, ends = np.concatenate([np.zeros((3, 0), np.int64), *spans], axis=1)
    order = np.argsort(row, kind="stable")
    row, begins, ends = row[order], begins[order], ends[order]
    bounds = np.searchsorted(row, np.arange(len(table) + 1))
    kept, runs = [], []
    for number, (x, y) in enumerate(zip(bounds[:-1], bounds[1:])):
        text, own = data[offsets[number] : offsets[number + 1]], ((), ())
        if x < y:
            own = _union(begins[x:y], ends[x:y])
            edges = np.r_[0, np.column_stack(own).ravel(), len(text)]
            text = np.concatenate([text[p:q] for p, q in zip(edges[::2], edges[1::2])])
        kept.append(text.tobytes())
        runs.append([{"begin": int(p), "end": int(q)} for p, q in zip(*own)])
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    return pa.table({"doc_id": table.column("doc_id"), "n_bytes": np.diff(offsets), "removed": pa.array(runs, kind), "kept": pa.array(kept, pa.binary())})


def without_repeats(documents: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Remove from each text what a document with a smaller ``doc_id`` already holds.

    Texts are UTF-8 bytes (null: empty). A byte goes when it lies in a string of
    ``least`` bytes (16 or more) that also starts in a document with a smaller
    id, judged on the texts as given. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``removed`` (the maximal removed runs as byte offsets) and
    ``kept`` (the remaining bytes).

    Rows without an id rank after all others and repeat nothing of each other.
    Rows with the same id don't repeat each other either. Other columns are
    ignored.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares, buckets = SHARES * partitions, BUCKETS * partitions
    mark = F.xxhash64("text")
    texts = documents.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID - 1)).alias("id"), mark.alias("mark"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shares)).cast("int").alias("share"),
    ).groupBy("share")
    announced = texts.applyInArrow(lambda t: _announce(t, least, buckets), "bucket int, share int, anchors binary, several binary")
    shared = announced.groupBy("bucket").applyInArrow(lambda t: _shared_anchors(t), "share int, bucket int, anchors binary")
    sent = texts.cogroup(shared.groupBy("share")).applyInArrow(
        lambda t, anchors: _send(t, anchors, least, buckets), "bucket int, n long, open long, packed binary, share int"
    )
    spans = sent.groupBy("bucket").applyInArrow(lambda t: _meet(t, least), "share int, spans binary")
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, n_bytes long, removed array<struct<begin long, end long>>, kept binary"
    return texts.cogroup(spans.groupBy("share")).applyInArrow(lambda t, found: _cut(t, found), schema)
