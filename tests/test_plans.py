"""Physical plans: no Python evaluation, no cartesian products, pushed-down scans."""

import pytest

from tests.registry import JOBS

BATCH = [
    "phenotype_labels", "cohort_sizes", "feature_tuples", "sparse_vectors", "dense_vectors", "labelled_vectors",
    "raw_feed_validation", "late_arrivals", "codes_per_patient", "cohort_drug_prevalence", "cohort_lab_mean",
    "case_candidate_labs", "labs_without_diagnoses", "medication_only_patients", "allow_listed_feature_tuples",
    "approx_patients_per_code", "approx_lab_value_quantiles", "encounter_upsert", "orphan_diagnoses",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_and_pushes(spark, small_dir):
    plan = _plan(JOBS["filter_code_prefix"](spark, small_dir))
    assert "ReadSchema: struct<encounter_id:bigint,code_id:string>" in plan
    assert "PushedFilters: [IsNotNull(code_id), StringStartsWith(code_id,250.)" in plan


def test_labels_shuffle_once_by_patient(spark, small_dir):
    from cohort_engine.plans.extract import Extract

    plan = _plan(Extract(spark, small_dir).labels)
    assert plan.count("hashpartitioning(patient_id") == 1


def test_repeated_patient_rows_are_not_broadcast(spark):
    from cohort_engine.operators.cohorts import join_sliced

    events = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "patient_id string, n int")
    patients = spark.createDataFrame([("a", "case")], "patient_id string, kind string")
    joined = join_sliced(events, patients, "inner")
    assert sorted(map(tuple, joined.collect())) == [("a", 1, "case"), ("a", 2, "case")]
    assert "Broadcast" not in _plan(joined)


def test_returned_tables_survive_later_jobs(spark, odd_dir):
    """No job overwrites files that another job's returned DataFrame still
    reads: build all results first, collect them afterwards. (Running the
    same job again replaces its own tables, by design.)"""
    names = ["load_events", "lab_quarantine", "phenotype_labels", "feature_tuples", "sparse_vectors",
             "dense_vectors", "labelled_vectors", "indexed_feature_tuples", "export_labels_tsv", "read_labels_tsv",
             "export_feature_tuples_tsv", "read_feature_tuples_tsv", "raw_csv_scan", "encounter_upsert"]
    results = {name: JOBS[name](spark, odd_dir) for name in names}
    for name in names:
        assert results[name].count() > 0


def test_catalog_lists_every_job(capsys):
    from cohort_engine.__main__ import main

    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("phenotype_labels", "feature_set_comparison", "stream_lab_events", "cohort_code_prevalence"):
        assert name in out
    assert len(JOBS) >= 80
