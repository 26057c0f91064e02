"""Feature aggregation and vector assembly on small hand-made events."""

import pytest
from pyspark.sql import functions as F

from cohort_engine.operators import features

P = "patient1"


def _dx(spark, codes):
    return spark.createDataFrame([(P, None, c) for c in codes], "patient_id string, ts timestamp, code string")


def _labs(spark, rows):
    return spark.createDataFrame([(P, None, n, v) for n, v in rows], "patient_id string, ts timestamp, result_name string, value double")


def _as_dict(df):
    return {(r.patient_id, r.feature): r.value for r in df.collect()}


@pytest.mark.parametrize(
    "codes, expected",
    [
        (["code1"], {"code1": 1.0}),
        (["code1", "code2"], {"code1": 1.0, "code2": 1.0}),
        (["code1", "code1"], {"code1": 2.0}),
        (["code1", "code1", "code2"], {"code1": 2.0, "code2": 1.0}),
    ],
)
def test_counts(spark, codes, expected):
    assert _as_dict(features.diagnosis_features(_dx(spark, codes))) == {(P, k): v for k, v in expected.items()}


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([("code1", 42.0)], {"code1": 42.0}),
        ([("code1", 42.0), ("code2", 24.0)], {"code1": 42.0, "code2": 24.0}),
        ([("code1", 42.0), ("code1", 24.0)], {"code1": 33.0}),
        ([("code1", 42.0), ("code1", 24.0), ("code2", 7475.0)], {"code1": 33.0, "code2": 7475.0}),
        ([("code1", float("nan")), ("code2", 1.0)], {"code2": 1.0}),
    ],
)
def test_lab_means(spark, rows, expected):
    assert _as_dict(features.lab_features(_labs(spark, rows))) == {(P, k): v for k, v in expected.items()}


@pytest.mark.parametrize("entry, expected", [("code2", {"code2": 1.0}), ("code1", {"code1": 2.0}), (None, {})])
def test_allow_list(spark, entry, expected):
    lines = [("diagnosis", 1, entry)] if entry else [("lab", 1, "code1")]
    lists = features.allow_lists(spark.createDataFrame(lines, "list_name string, line_no int, line string"))
    dx = features.diagnosis_features(_dx(spark, ["code1", "code1", "code2"]))
    assert _as_dict(features.keep_allow_listed(dx, lists, "diagnosis")) == {(P, k): v for k, v in expected.items()}


def test_allow_lists_split_and_case(spark):
    lines = [("diagnosis", 1, "250.00\r401.9\rV77.1"), ("diagnosis", 2, "v77.1"), ("lab", 1, " Glucose"),
             ("lab", 2, "glucose"), ("lab", 3, ""), ("medication", 1, "a\r\nb")]
    got = {(r.list_name, r.entry) for r in features.allow_lists(spark.createDataFrame(lines, "list_name string, line_no int, line string")).collect()}
    assert got == {("diagnosis", "250.00"), ("diagnosis", "401.9"), ("diagnosis", "v77.1"), ("lab", " glucose"),
                   ("lab", "glucose"), ("lab", ""), ("medication", "a"), ("medication", "b")}


def _tuples(spark, rows):
    return spark.createDataFrame(rows, "patient_id string, feature string, value double")


def test_sparse_vectors(spark):
    t = _tuples(spark, [(P, "code2", 49.0), (P, "code7", 19.0), (P, "code1", 24.0)])
    row = features.sparse_vectors(t).first()
    assert (row.size, row.indices, row.values) == (3, [0, 1, 2], [24.0, 49.0, 19.0])
    t = _tuples(spark, [("patient1", "code0", 42.0), ("patient1", "code2", 24.0), ("patient2", "code1", 12.0)])
    got = {r.patient_id: (r.size, r.indices, r.values) for r in features.sparse_vectors(t).collect()}
    assert got == {"patient1": (3, [0, 2], [42.0, 24.0]), "patient2": (3, [1], [12.0])}
    dense = {r.patient_id: r.features for r in features.dense_vectors(features.sparse_vectors(t)).collect()}
    assert dense == {"patient1": [42.0, 0.0, 24.0], "patient2": [0.0, 12.0, 0.0]}


def test_index_is_code_point_order(spark):
    t = _tuples(spark, [("a", "alt", 1.0), ("a", "V70.0", 1.0), ("b", "250.00", 1.0), ("b", "Zeta", 1.0)])
    got = {r.feature: r.idx for r in features.feature_index(t).collect()}
    assert got == {"250.00": 0, "V70.0": 1, "Zeta": 2, "alt": 3}
    vocab = {r.feature: (r.n_features, r.patients) for r in features.feature_vocabulary(t).collect()}
    assert vocab["alt"] == (4, 1)


def test_duplicate_feature_fails(spark):
    # The same name as a drug and as a lab of one patient.
    t = _tuples(spark, [(P, "insulin", 2.0), (P, "insulin", 5.0)])
    with pytest.raises(Exception, match="duplicate feature"):
        features.sparse_vectors(t).collect()


def test_dense_width_is_linear(spark):
    width = 3000
    t = spark.range(width).select(F.lit(P).alias("patient_id"), F.format_string("f%05d", "id").alias("feature"),
                                  F.col("id").cast("double").alias("value")).where(F.col("id") % 7 == 0)
    other = _tuples(spark, [("patient2", "f00001", 1.0)])
    dense = {r.patient_id: r.features for r in features.dense_vectors(features.sparse_vectors(t.unionByName(other))).collect()}
    size = width // 7 + 2
    assert len(dense[P]) == size and len(dense["patient2"]) == size
    assert dense["patient2"][1] == 1.0 and sum(dense["patient2"]) == 1.0


def test_filter_before_or_after_aggregation_agree(spark, odd_dir):
    from cohort_engine.plans.extract import Extract
    from tests.compare import rows

    ex = Extract(spark, odd_dir)
    lists = ex.allow_lists
    after = features.keep_allow_listed(features.diagnosis_features(ex.diagnoses), lists, "diagnosis")
    entries = lists.where(F.col("list_name") == "diagnosis").select(F.col("entry").alias("code"))
    before = features.diagnosis_features(ex.diagnoses.join(entries, "code", "left_semi"))
    assert rows(after.collect()) == rows(before.collect())
