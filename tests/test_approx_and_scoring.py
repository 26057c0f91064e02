"""Queries without exact SQL: error bounds against brute force, and the laws
the clustering jobs must satisfy."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from cohort_engine.plans import scoring
from cohort_engine.plans.extract import Extract


def test_patients_per_code_within_bound(spark, odd_dir):
    est = {r.code: r.patients_estimate for r in scoring.approx_patients_per_code(spark, odd_dir).collect()}
    exact = defaultdict(set)
    codes = set()
    for r in Extract(spark, odd_dir).diagnoses.collect():
        if r.code is not None:
            codes.add(r.code)
            if r.patient_id is not None:
                exact[r.code].add(r.patient_id)
    assert set(est) == codes
    for code in codes:
        n = len(exact[code])
        assert abs(est[code] - n) <= 0.05 * n


def test_lab_quantiles_within_rank_error(spark, odd_dir):
    values = defaultdict(list)
    for r in Extract(spark, odd_dir).labs.collect():
        if r.result_name is not None and not math.isnan(r.value):
            values[r.result_name].append(r.value)
    got = scoring.approx_lab_value_quantiles(spark, odd_dir).collect()
    assert {r.result_name for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.result_name])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in xs
            assert bisect_left(xs, v) <= q * n + 0.01 * n
            assert bisect_right(xs, v) >= q * n - 0.01 * n


def _largest_share(labels, patients=None):
    counts = defaultdict(int)
    for r in labels.collect():
        if patients is None or r.patient_id in patients:
            counts[r.label] += 1
    return max(counts.values()) / sum(counts.values()), sum(counts.values())


def test_cluster_and_score_laws(spark, odd_dir):
    rows = {r.algorithm: r for r in scoring.cluster_and_score(spark, odd_dir).collect()}
    assert set(rows) == {"kmeans", "gmm"}
    ex = Extract(spark, odd_dir)
    featured = {r.patient_id for r in ex.feature_tuples.select("patient_id").distinct().collect()}
    share, n = _largest_share(ex.labels, featured)
    for r in rows.values():
        assert r.n == n
        assert share - 1e-12 <= r.purity <= 1 + 1e-12


def test_feature_set_comparison_laws(spark, odd_dir):
    rows = scoring.feature_set_comparison(spark, odd_dir).collect()
    assert {(r.feature_set, r.algorithm) for r in rows} == {
        (s, a) for s in ("all", "filtered") for a in ("kmeans", "gmm")
    }
    ex = Extract(spark, odd_dir)
    for feature_set, tuples in (("all", ex.feature_tuples), ("filtered", ex.allow_listed_tuples)):
        patients = {r.patient_id for r in tuples.select("patient_id").distinct().collect()}
        share, n = _largest_share(ex.labels, patients)
        for r in rows:
            if r.feature_set == feature_set:
                assert r.n == n
                assert share - 1e-12 <= r.purity <= 1 + 1e-12


@pytest.mark.parametrize("name", ["kmeans_assign", "gmm_assign"])
def test_embedding_clusters(spark, odd_dir, name):
    got = getattr(scoring, name)(spark, odd_dir).collect()
    emb = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    usable = [r for r in emb if r.embedding is not None and len(r.embedding) == 64
              and all(x is not None and not math.isnan(x) for x in r.embedding)]
    assert {r.vec_id for r in got} == {r.vec_id for r in usable}
    assert {r.cluster for r in got} <= {0, 1, 2}
