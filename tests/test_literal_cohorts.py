"""Cohort joins and lists on a few rows, with the expected rows written out."""

from datetime import datetime

import pytest

from cohort_engine.operators import cohorts
from cohort_engine.operators.filters import sample_by_id_modulo

AT = datetime(2012, 1, 1)


@pytest.fixture(scope="module")
def events(spark):
    labs = [("p1", AT, "glucose", 90.0), ("p1", AT, "glucose", 90.0), ("p2", AT, "fasting glucose", 120.0), ("p3", AT, "hba1c", 5.0), (None, AT, "glucose", 1.0)]
    orders = [("p1", AT, "metformin"), ("p1", AT, "aspirin"), ("p1", AT, "aspirin"), ("p4", AT, "aspirin"), ("p4", AT, "aspirin"), (None, AT, "aspirin")]
    diagnoses = [("p1", AT, "250.00"), ("p5", AT, "401.9"), (None, AT, "401.9")]
    return (
        spark.createDataFrame(labs, "patient_id string, ts timestamp, result_name string, value double"),
        spark.createDataFrame(orders, "patient_id string, ts timestamp, medicine string"),
        spark.createDataFrame(diagnoses, "patient_id string, ts timestamp, code string"),
    )


def test_labs_with_and_without_a_diagnosis(events):
    labs, _, diagnoses = events
    assert [(r.patient_id, r.value) for r in cohorts.semi_join_patients(labs, diagnoses).collect()] == [("p1", 90.0)] * 2
    without = {(r.patient_id, r.result_name) for r in cohorts.anti_join_patients(labs, diagnoses).collect()}
    assert without == {("p2", "fasting glucose"), ("p3", "hba1c"), (None, "glucose")}


def test_glucose_tested_patients_count_their_rows(events):
    assert {tuple(r) for r in cohorts.glucose_tested_patients(events[0]).collect()} == {("p1", 2), ("p2", 1)}


def test_patients_seen_only_in_orders(events):
    labs, orders, diagnoses = events
    assert [tuple(r) for r in cohorts.medication_only_patients(orders, diagnoses, labs).collect()] == [("p4", 2)]


def test_medicines_are_listed_once_and_in_order(events):
    assert {r.patient_id: r.medicines for r in cohorts.medicines_per_patient(events[1]).collect()} == {"p1": ["aspirin", "metformin"], "p4": ["aspirin"]}


def test_samples_take_whole_patients_by_their_leading_digits(spark):
    ids = ["000000034-x", "000000034-x", "000000035", "00000034", "12345678a", "", None]
    rows = spark.createDataFrame([(i,) for i in ids], "patient_id string")
    assert [r.patient_id for r in sample_by_id_modulo(rows).collect()] == ["000000034-x"] * 2
