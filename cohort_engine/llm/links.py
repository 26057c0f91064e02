"""Groups of similar shingle sets: candidate pairs from shared buckets, exact
verification, and connected components.

Sets that may be similar share a bucket (a rare shingle, or a band of a MinHash
signature). A bucket may hold a third of all sets, so its pairs are never listed.
One member leads each bucket and is compared with all others; that settles
buckets of near copies. Only members that are still in another group than their
leader are then compared with the rest of their bucket, so no link between
groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_engine.llm.arrays import folded_lists, lower_ascii, pieces, shingle_sets, text_bytes
from cohort_engine.llm.bit_tables import bit_table, may_hold

#: 64-bit parts of a set's parity signature, and further ones of sets with many members.
SIGNATURE_PARTS, FINE_PARTS = 8, 32
MANY_MEMBERS = 768


def _parities(members: np.ndarray, parts: int) -> np.ndarray:
    bits = np.bincount((members >> np.uint64(20)).astype(np.int64) & (64 * parts - 1), minlength=64 * parts) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def signature(members: np.ndarray) -> np.ndarray:
    """512 parities of the members of a set, as 64-bit numbers, and 2,048 finer ones if it has many.

    Two sets differ in at least as many members as either kind in bits. About half
    the parities of unrelated sets differ, too few to tell large sets apart by 512.
    """
    coarse = _parities(members, SIGNATURE_PARTS)
    return coarse if len(members) < MANY_MEMBERS else np.concatenate([coarse, _parities(members, FINE_PARTS)])


def enough_overlap(shared: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes with ``shared`` common members reach the similarity."""
    return 100 * shared >= percent * (size + other - shared)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every end of ``links`` (``a``, ``b``).

    Stars are formed in turn around the smallest neighbour of each id, which
    halves distances, until nothing changes. The neighbours of an id meet in a
    join; adaptive execution splits that of an id with very many.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("a"), F.least("a", "m").alias("m"))
        # Larger neighbours of each id move to its smallest one.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        # Each id then points to its smallest neighbour, and its other neighbours follow.
        small = large.join(down, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.a", "e.b").where("a > b").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 30)), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == state:
            return edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now


def shingle_table(texts: DataFrame, size: int, ids: DataFrame) -> DataFrame:
    """``id`` and ``shingles``, the sorted distinct shingle hashes of each ``text`` named in ``ids``.

    Texts are picked where they are, by a table of bits, so they are never
    shuffled; a few that are not asked for may slip through.
    """
    wanted = bit_table(ids.select(F.col("id").alias("code")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted, batch.column("id").to_numpy().view(np.uint64))))
            data, offsets = text_bytes(batch.column("text"))
            for a, b in pieces(offsets):
                own = [s.view(np.int64) for s in shingle_sets(lower_ascii(data[offsets[a] : offsets[b]]), offsets[a : b + 1] - offsets[a], size)]
                yield pa.RecordBatch.from_arrays([batch.column("id")[a:b], folded_lists(own, pa.int64())], ["id", "shingles"])

    return texts.select("id", "text").mapInArrow(build, "id long, shingles array<long>").dropDuplicates(["id"])


def _signatures_agree(one: Column, other: Column, total: Column, percent: int) -> Column:
    """False only if sets with these signatures and this total size can't be similar enough."""
    differ = sum((F.bit_count(one[k].bitwiseXOR(other[k])) for k in range(SIGNATURE_PARTS)), F.lit(0))
    fine = lambda parts: F.slice(parts, SIGNATURE_PARTS + 1, FINE_PARTS)
    bits = F.zip_with(fine(one), fine(other), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    both = F.least(F.size(one), F.size(other)) > SIGNATURE_PARTS
    differ = F.greatest(differ, F.when(both, F.aggregate(bits, F.lit(0), lambda total, n: total + n)))
    return 100 * (total - differ) >= percent * (total + differ)


def _verified(pairs: DataFrame, heads: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int) -> tuple[DataFrame, DataFrame]:
    """The pairs ``a``, ``b`` whose whole sets are similar enough, and all pairs whose whole sets were compared.

    Signatures rule out most others first; ``sets`` then gives the sets of the ids it is asked for.
    """
    side = lambda end: heads.select(F.col("id").alias(end), F.col("size").alias(f"size_{end}"), F.col("signature").alias(f"signature_{end}"))
    agree = _signatures_agree(F.col("signature_a"), F.col("signature_b"), F.col("size_a") + F.col("size_b"), percent)
    likely = pairs.join(side("a"), "a").join(side("b"), "b").where(agree).select("a", "b").checkpoint()
    found = sets(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()).checkpoint()
    own = lambda end: found.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    similar = likely.join(own("a"), "a").join(own("b"), "b").where(
        enough_overlap(shared, F.size("set_a"), F.size("set_b"), percent)
    ).select("a", "b").checkpoint()
    return similar, likely


def similar_components(postings: DataFrame, heads: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int, crowded: bool = False) -> tuple[DataFrame, DataFrame]:
    """Link the sets that share a bucket and are similar enough.

    ``heads`` has ``id``, ``size`` and ``signature`` of each set, and its ``group``:
    sets of one size that are in the same buckets may form a group, named by the id
    of one of them. ``postings`` has a row per group and ``bucket``: ``id`` (of the
    group), ``size``, ``members`` and ``place``, the number of elements of its sets
    that come before the shared one in the common order (0 if buckets have no
    order). Returns the components of linked ids and the links found.

    Pairs of groups are formed and filtered first; the members are compared only
    in pairs that are left. Where buckets are ``crowded``, with many sets that share
    a bucket by chance, signatures join in and rule pairs out while they form.
    """
    spread = F.xxhash64("id").bitwiseAND((1 << 40) - 1)
    ranked = postings.withColumn("rank", F.shiftleft(F.least("place", F.lit((1 << 22) - 1)).cast("long"), 40) + spread)
    buckets = ranked.groupBy("bucket").agg(F.min("rank").alias("first"), F.sum("members").alias("n")).where("n > 1")
    leads = (F.col("rank") == F.col("first")).alias("leads")
    shared = ranked.join(buckets.drop("n"), "bucket").select("bucket", F.col("id").alias("group"), "size", "place", leads).checkpoint()
    members = heads.select("id", "group")

    rest = lambda x: F.col(f"{x}.size") - F.col(f"{x}.place")
    near = enough_overlap(F.least(rest("x"), rest("y")), F.col("x.size"), F.col("y.size"), percent)
    ends = lambda x, y: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]
    met = (F.col("x.bucket") == F.col("y.bucket")) & near
    # The first set of the group that leads a bucket is compared with all sets of the bucket.
    led = shared.where("leads").alias("x").join(shared.alias("y"), met).select(F.col("x.group").alias("one"), F.col("y.group").alias("group")).distinct()
    led = led.join(members, "group").where("one != id").select(*ends("one", "id")).distinct()
    links, compared = _verified(led, heads, sets, percent)
    groups = connected_components(links)

    placed = shared.join(members, "group").withColumn("leads", F.col("leads") & (F.col("id") == F.col("group"))).drop("group")
    placed = placed.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    leaders = placed.where("leads").groupBy("bucket").agg(F.min("component").alias("main"))
    others = placed.join(leaders, "bucket").where("component != main and not leads").drop("main").checkpoint()
    open_buckets = others.select("bucket").distinct()
    mixed = placed.where("not leads").join(open_buckets, "bucket", "left_semi")
    apart = met & (F.col("x.component") != F.col("y.component"))
    if crowded:
        signed = heads.select("id", "signature")
        others, mixed = others.join(signed, "id"), mixed.join(signed, "id")
        apart &= _signatures_agree(F.col("x.signature"), F.col("y.signature"), F.col("x.size") + F.col("y.size"), percent)
    apart = others.alias("x").join(mixed.alias("y"), apart).select(*ends("x.id", "y.id")).distinct()
    # Two sets found too different in one bucket often share others, led by a third.
    more, _ = _verified(apart.join(compared, ["a", "b"], "left_anti"), heads, sets, percent)
    links = links.union(more)
    return connected_components(links), links
