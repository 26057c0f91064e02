"""Find benchmark passages in documents, tolerating substituted words.

Spaced seeds do the search: a mask looks at some words of a stretch and
ignores the others, so a passage is still found when some of its words were
replaced. The masks are chosen so that one of them sees only equal words in
every window that agrees well enough, wherever the replaced words stand. Seeds
of all benchmark items are hashed into a table of bits; the scan of the
documents hashes every position under every mask and keeps only positions that
the table may hold. Those few are joined with the benchmark seeds, and each hit
is verified by comparing the words around it, in every window of the item that
holds the seed.

Only column functions are used. The table of bits is the one thing sent to all
tasks. It grows with the benchmark up to ``MOST_BITS``; beyond that it only lets
more positions pass on to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_engine.llm.rows import text_key, without

#: Words compared around a hit, and the share of them that must agree.
WINDOW = 20
AGREEMENT = 0.8
#: Positions of the words that each mask looks at. The first two miss no window of
#: 15 to 20 words with a fifth of them replaced, all four none of 7 words or more.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 2, 3, 6), (0, 1, 3, 5, 6))
LONG_MASKS, LONG_WORDS = 2, 15
SHORTEST = 1 + min(mask[-1] for mask in MASKS)
#: Items of fewer words turn up by chance, so only a text of just these words leaks them.
LEAST_WORDS = 7
#: Size of the largest table of bits (8 MB), and bits to a seed in smaller ones.
MOST_BITS, SEED_BITS = 1 << 26, 32


def word_codes(text: Column) -> Column:
    """A hash of every word of the text in lower case, punctuation ignored."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds() -> list[Column]:
    """The seed of each mask at the place ``at`` of ``codes``, null where it doesn't fit,
    and that of a whole text of few words."""
    words = F.size("codes")
    masked = [
        F.when(words > F.col("at") + mask[-1], F.xxhash64(F.lit(m), *[F.get("codes", F.col("at") + offset) for offset in mask]))
        for m, mask in enumerate(MASKS)
    ]
    return [*masked, F.when((F.col("at") == 0) & (words < LEAST_WORDS), F.xxhash64(F.lit(len(MASKS)), "codes"))]


def _positions(table: DataFrame, *columns: str) -> DataFrame:
    """A row for every place in ``codes`` where a mask fits, and for the start of shorter texts."""
    places = F.when(F.size("codes") > 0, F.sequence(F.lit(0), F.greatest(F.size("codes") - SHORTEST, F.lit(0))))
    return table.select(*columns, "codes", F.explode(places).alias("at"))


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Every seed of every item: ``seed``, ``item_id``, the item's words that share
    a window with it, how many of them come before it, the window's length, and
    ``stretch``, which is the same for equal words and lengths."""
    places = _positions(benchmark.select("item_id", word_codes(F.col("text")).alias("codes")), "item_id")
    words = F.size("codes")
    length = F.least(words, F.lit(WINDOW))
    first = F.greatest(F.lit(0), F.col("at") + F.least(F.lit(SHORTEST), length) - length)
    *masked, whole = _seeds()
    used = F.when(words < LEAST_WORDS, F.array(whole)).when(words < LONG_WORDS, F.array(*masked)).otherwise(F.array(*masked[:LONG_MASKS]))
    found = places.select(
        "item_id",
        F.explode(F.array_compact(used)).alias("seed"),
        F.slice("codes", first + 1, F.col("at") + length - first).alias("item_words"),
        (F.col("at") - first).alias("lead"),
        length.alias("length"),
    )
    return found.withColumn("stretch", F.xxhash64("item_words", "length"))


def _slots(seed: Column, bits: int) -> tuple[Column, Column]:
    return seed.bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned(seed, 32).bitwiseAND(F.lit(bits - 1))


def _bit_table(seeds: DataFrame) -> tuple[Column, int]:
    """A table with two bits set for every seed, as 64-bit numbers, and how many bits it has."""
    bits = min(MOST_BITS, 1 << max(16, (SEED_BITS * seeds.count()).bit_length()))
    slots = seeds.select(F.explode(F.array(*_slots(F.col("seed"), bits))).alias("slot"))
    one = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    table = [0] * (bits // 64)
    for row in slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(one).alias("bits")).toLocalIterator():
        table[row["at"]] = row["bits"]
    return seeds.sparkSession.createDataFrame([(table,)], "bits array<long>").scalar(), bits


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored. A document leaks an item when, in
    a window of 20 words of the item (all its words if it has fewer), at least
    80 percent stand in the document in the same places; an item of fewer than
    seven words leaks only where it is the whole text. Returns a row per
    document and leaked item: ``doc_id``, ``item_id``, ``agreement`` (the best
    window's share of equal words), ``first_word`` (where the first such window
    starts in the document) and ``text_key`` (``xxhash64`` of the text, which
    tells apart texts that share an id).

    Null texts count as empty; texts and items without words leak nothing.
    Repeated rows give one result row. A very long text is hashed word by word
    in one task, which holds its word hashes, 8 bytes each.
    """
    seeds = benchmark_seeds(benchmark)
    table, bits = _bit_table(seeds.select("seed").distinct())
    known = lambda slot: F.getbit(F.get(table, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(F.lit(63)).cast("int")) == 1
    scanned = _positions(
        documents.select("doc_id", text_key().alias("text_key"), word_codes(F.col("text")).alias("codes")), "doc_id", "text_key"
    )
    # A row per mask keeps the generated code of the scan small enough to be compiled.
    low, high = _slots(F.col("seed"), bits)
    first = F.greatest(F.lit(0), F.col("at") - WINDOW)
    near = scanned.select("*", F.explode(F.array(*_seeds())).alias("seed")).where(known(low) & known(high)).select(
        "doc_id", "text_key", "at", "seed", first.alias("from"), F.slice("codes", first + 1, F.lit(3 * WINDOW)).alias("around")
    )
    # Items that share a stretch of words are compared once and told apart afterwards.
    stretches = seeds.drop("item_id").dropDuplicates(["seed", "stretch", "lead"])
    hits = near.join(stretches, "seed")
    start = F.col("at") - F.col("lead")
    equal = F.transform(
        "item_words", lambda word, k: F.when(F.get("around", F.greatest(start - F.col("from") + k, F.lit(-1))) == word, 1).otherwise(0)
    )
    compared = hits.select("doc_id", "text_key", "stretch", "length", start.alias("start"), equal.alias("equal")).distinct()
    windows = F.transform(
        F.sequence(F.lit(0), F.size("equal") - F.col("length")),
        lambda k: F.struct(
            F.aggregate(F.slice("equal", k + 1, F.col("length")), F.lit(0), lambda n, one: n + one).alias("equal"), (-k).alias("back")
        ),
    )
    best = compared.withColumn("best", F.array_max(windows))
    return (
        best.select("doc_id", "text_key", "stretch", (F.col("start") - F.col("best.back")).alias("start"), (F.col("best.equal") / F.col("length")).alias("agreement"))
        .where(F.col("agreement") >= AGREEMENT)
        .groupBy("doc_id", "text_key", "stretch")
        .agg(F.max("agreement").alias("agreement"), F.min("start").alias("start"))
        .join(seeds.select("stretch", "item_id").distinct(), "stretch")
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max("agreement").alias("agreement"), F.greatest(F.min("start"), F.lit(0)).alias("first_word"))
        .select("doc_id", "item_id", "agreement", "first_word", "text_key")
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, all columns kept."""
    return without(documents, benchmark_leaks(documents, benchmark))
