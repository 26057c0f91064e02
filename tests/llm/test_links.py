"""Groups of sets with one prefix whose members are not all alike."""

from pyspark.sql import functions as F

from cohort_engine.llm.links import signature, similar_components
from cohort_engine.llm.similar_documents import np


def test_members_of_a_group_are_linked_without_their_first(spark):
    """Sets 1 to 4 share a prefix and so form one group, led by 1; only 2, 3 and, from another group, 5 are alike."""
    tail = lambda start: [*range(100), *range(start, start + 100)]
    values = {1: tail(1000), 2: tail(2000), 3: [*tail(2000)[:-1], 9999], 4: tail(4000), 5: [*tail(2000)[1:], 8888]}
    group = {1: 1, 2: 1, 3: 1, 4: 1, 5: 5}
    codes = {k: np.random.default_rng(0).integers(0, 2**62, 10_000, dtype=np.uint64)[v] for k, v in values.items()}
    heads = [(k, 200, [int(x) for x in signature(np.sort(codes[k]))], group[k]) for k in values]
    sets = spark.createDataFrame([(k, sorted(int(x) for x in v)) for k, v in codes.items()], "id long, shingles array<long>")
    postings = spark.createDataFrame([(7, 1, 200, 4, 1), (8, 1, 200, 4, 2), (7, 5, 200, 1, 0)], "bucket long, id long, size long, members long, place long")
    found, _ = similar_components(
        postings, spark.createDataFrame(heads, "id long, size long, signature array<long>, group long"),
        lambda ids: sets.join(ids, "id", "left_semi"), 80,
    )
    assert {(r.id, r.component) for r in found.where(F.col("component").isNotNull()).collect()} == {(2, 2), (3, 2), (5, 2)}


def test_large_unrelated_sets_are_ruled_out_by_signature(spark):
    """Only the whole sets of 1 and 2, which are alike, are fetched; 3 and 4 merely share their bucket."""
    codes = np.random.default_rng(1).integers(0, 2**62, 20_000, dtype=np.uint64)
    values = {1: codes[:5000], 2: codes[10:5010], 3: codes[6000:11_000], 4: codes[12_000:17_000]}
    heads = [(k, 5000, [int(x) for x in signature(np.sort(v))], k) for k, v in values.items()]
    sets = spark.createDataFrame([(k, sorted(int(x) for x in v)) for k, v in values.items()], "id long, shingles array<long>")
    postings = spark.createDataFrame([(7, k, 5000, 1, 0) for k in values], "bucket long, id long, size long, members long, place long")
    asked = set()

    def fetch(ids):
        asked.update(r.id for r in ids.collect())
        return sets.join(ids, "id", "left_semi")

    found, _ = similar_components(postings, spark.createDataFrame(heads, "id long, size long, signature array<long>, group long"), fetch, 90)
    assert asked == {1, 2}
    assert {(r.id, r.component) for r in found.where(F.col("component").isNotNull()).collect()} == {(1, 1), (2, 1)}
