"""The labelling rule on a hand-made branch table: one patient per branch."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohort_engine.criteria import DIABETES_FILE_CRITERIA
from cohort_engine.operators import cohorts, phenotype

JAN, FEB, MAR = (dt.datetime(2020, m, 1) for m in (1, 2, 3))

# (patient, diagnosis codes, medications with dates, labs with values, label, label with the file's list)
BRANCHES = [
    ("p01", ["250.00"], [], [("glucose", 90.0)], 1, 1),
    ("p02", ["250.02"], [("lantus", JAN)], [], 1, 1),
    ("p03", ["250.4"], [("metformin", JAN), ("lantus", FEB), ("metformin", MAR)], [], 1, 1),
    ("p04", ["250.00"], [("lantus", JAN), ("metformin", FEB)], [], 3, 3),
    ("p05", ["250.00"], [("lantus", JAN), ("metformin", JAN)], [], 3, 3),
    ("p06", ["250.00", "250.01"], [], [], 3, 3),
    ("p07", [], [], [("glucose", 110.0)], 2, 2),
    ("p08", [], [], [("fasting glucose", 110.0)], 3, 3),
    ("p09", [], [], [("glucose", 90.0), ("hba1c", 6.0)], 3, 3),
    ("p10", [], [], [("hba1c", 5.0)], 3, 3),
    ("p11", ["V77.1"], [], [("glucose", 90.0)], 3, 3),
    ("p12", ["250.1"], [], [("glucose", 90.0)], 3, 3),
    ("p13", ["250"], [], [("glucose", 90.0)], 2, 2),
    ("p14", ["648.0"], [], [("glucose", 90.0)], 2, 3),
    ("p15", [], [("lantus", JAN)], [("urine glucose", 500.0)], 2, 2),
    ("p16", [], [("metformin", JAN)], [], 3, 3),
    ("p17", ["250.40"], [], [], 3, 3),
    ("p18", ["648"], [], [("glucose", 90.0)], 3, 2),
    # NaN never crosses a threshold.
    ("p19", [], [], [("glucose", float("nan"))], 2, 2),
    # A null first order time makes the comparison false.
    ("p20", ["250.00"], [("lantus", JAN), ("metformin", None)], [], 3, 3),
]


@pytest.fixture(scope="module")
def tables(spark):
    dx = [(p, dt.datetime(2020, 1, 1), c) for p, codes, _, _, _, _ in BRANCHES for c in codes]
    med = [(p, t, m) for p, _, meds, _, _, _ in BRANCHES for m, t in meds]
    lab = [(p, dt.datetime(2020, 1, 1), n, v) for p, _, _, labs, _, _ in BRANCHES for n, v in labs]
    # Rows of other patients and null ids must not change anything.
    dx.append((None, None, "250.00"))
    lab.append((None, None, "glucose", 90.0))
    return (
        spark.createDataFrame(dx, "patient_id string, ts timestamp, code string"),
        spark.createDataFrame(med, "patient_id string, ts timestamp, medicine string"),
        spark.createDataFrame(lab, "patient_id string, ts timestamp, result_name string, value double"),
    )


def _labels(facts):
    return {r.patient_id: r.label for r in phenotype.phenotype_labels(facts).collect()}


def test_branch_labels(tables):
    facts = phenotype.patient_facts(*tables)
    assert _labels(facts) == {p: label for p, *_, label, _ in BRANCHES}


def test_file_criteria_labels(tables):
    facts = phenotype.patient_facts(*tables, criteria=DIABETES_FILE_CRITERIA)
    assert _labels(facts) == {p: label for p, *_, label in BRANCHES}


def test_paths_partition_the_cases(tables):
    facts = phenotype.patient_facts(*tables)
    paths = {k: {r.patient_id for r in phenotype.case_path_patients(facts, k).collect()} for k in (1, 2, 3)}
    assert paths == {1: {"p01"}, 2: {"p02"}, 3: {"p03"}}
    cases = {r.patient_id for r in phenotype.cohort_members(phenotype.phenotype_labels(facts), 1).collect()}
    assert cases == paths[1] | paths[2] | paths[3]
    counts = {r.path: r.patients for r in phenotype.case_path_counts(facts).collect()}
    assert counts == {1: 1, 2: 1, 3: 1}


def test_controls_and_sizes(tables):
    facts = phenotype.patient_facts(*tables)
    controls = {r.patient_id for r in phenotype.control_patients(facts).collect()}
    assert controls == {p for p, *_, label, _ in BRANCHES if label == 2}
    sizes = {r.label: r.patients for r in phenotype.cohort_sizes(phenotype.phenotype_labels(facts)).collect()}
    assert sizes == {1: 3, 2: 5, 3: 12}


def test_sizes_keep_zero_rows(spark):
    empty = spark.createDataFrame([], "patient_id string, label int")
    assert sorted(tuple(r) for r in phenotype.cohort_sizes(empty).collect()) == [(1, 0), (2, 0), (3, 0)]


def test_repeats_and_order_change_nothing(tables):
    dx, med, lab = tables
    base = _labels(phenotype.patient_facts(dx, med, lab))
    doubled = phenotype.patient_facts(dx.unionByName(dx), med.unionByName(med).orderBy(F.rand(3)), lab.unionByName(lab))
    assert _labels(doubled) == base


def test_flags_are_never_null(tables):
    flags = phenotype.patient_flags(phenotype.patient_facts(*tables))
    for row in flags.collect():
        assert all(v is not None for v in row)


def test_precedence(tables):
    _, med, _ = tables
    first = phenotype.first_order_time(med)
    got = {r.patient_id for r in phenotype.precedence(first).collect()}
    assert got == {"p03"}
    t1 = first.select("patient_id", "first_t1").where(F.col("first_t1").isNotNull())
    t2 = first.select("patient_id", "first_t2").where(F.col("first_t2").isNotNull())
    assert {r.patient_id for r in phenotype.precedence_join(t2, t1).collect()} == got


def test_cohort_lab_mean_weights_rows(spark):
    labs = spark.createDataFrame(
        [("a", None, "glucose", 100.0), ("a", None, "glucose", 200.0), ("b", None, "glucose", 600.0),
         ("b", None, "glucose, serum", 1.0), ("b", None, "glucose", float("nan"))],
        "patient_id string, ts timestamp, result_name string, value double",
    )
    labels = spark.createDataFrame([("a", 2), ("b", 2)], "patient_id string, label int")
    row = cohorts.cohort_lab_mean(labs, labels).first()
    assert (row.label, row.rows, row.mean_value) == (2, 3, 300.0)


def test_codes_per_patient_keeps_repeats(spark):
    dx = spark.createDataFrame(
        [("a", None, "401.9"), ("a", None, "250.00"), ("a", None, "401.9"), ("b", None, None)],
        "patient_id string, ts timestamp, code string",
    )
    got = {r.patient_id: r.codes for r in cohorts.codes_per_patient(dx).collect()}
    assert got == {"a": ["250.00", "401.9", "401.9"], "b": []}


def test_cohort_lab_summary_against_brute_force(spark, odd_dir):
    from bisect import bisect_left, bisect_right
    from collections import defaultdict

    from cohort_engine.plans.extract import Extract

    ex = Extract(spark, odd_dir)
    labels = {r.patient_id: r.label for r in ex.labels.collect()}
    values, patients = defaultdict(list), defaultdict(set)
    for r in ex.labs.collect():
        if r.patient_id is None or r.result_name is None or math.isnan(r.value) or r.patient_id not in labels:
            continue
        key = (labels[r.patient_id], r.result_name)
        values[key].append(r.value)
        patients[key].add(r.patient_id)
    got = {(r.label, r.result_name): r for r in cohorts.cohort_lab_summary(ex.labs, ex.labels).collect()}
    assert set(got) == set(values)
    for key, xs in values.items():
        r, xs = got[key], sorted(xs)
        n = len(xs)
        assert (r.patients, r.rows) == (len(patients[key]), n)
        assert r.mean_value == pytest.approx(sum(xs) / n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in xs
            assert bisect_left(xs, v) <= q * n + 0.01 * n and bisect_right(xs, v) >= q * n - 0.01 * n
