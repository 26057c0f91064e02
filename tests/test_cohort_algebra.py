"""Composing the set operators reproduces the labels of the one-pass job."""

from cohort_engine.criteria import DIABETES_CRITERIA
from cohort_engine.criteria.model import lab_rules_from_text
from cohort_engine.operators import cohorts, filters, phenotype
from cohort_engine.plans.extract import Extract
from cohort_engine.sources.feeds import register_views
from tests.compare import rows


def test_composition_equals_labels(spark, odd_dir):
    ex = Extract(spark, odd_dir)
    dx, med, lab = ex.diagnoses, ex.medications, ex.labs
    facts = phenotype.patient_facts(dx, med, None)
    cases = cohorts.union_cohorts({k: phenotype.case_path_patients(facts, k) for k in (1, 2, 3)}).select("patient_id")
    glucose = cohorts.distinct_patients(filters.filter_name_contains(lab))
    abnormal = filters.filter_abnormal_labs(lab)
    related = dx.where(DIABETES_CRITERIA.matches("DM_RELATED_DX", dx["code"]))
    controls = cohorts.except_patients(glucose, abnormal, related)
    universe = cohorts.distinct_patients(dx).unionByName(cohorts.distinct_patients(med)).unionByName(
        cohorts.distinct_patients(lab)
    )
    others = cohorts.except_patients(universe, cases, controls)
    composed = cohorts.union_cohorts({1: cases, 2: controls, 3: others})
    assert rows(composed.collect()) == rows(ex.labels.collect())


def test_views_and_rules_from_text(spark, odd_dir):
    assert "lab_results" in register_views(spark, odd_dir)
    assert spark.sql("SELECT count(*) AS n FROM lab_results").first().n > 0
    # Criteria text in the published format, made up for the test.
    text = ["# ABNORMAL LAB VALUES: CONTROLS", "'HbA1c' >=6.0%", "OR", "'Glucose' > 110 mg/dL", "OR",
            "'glucose' > 110 mg/dL", "'Glucose, Serum' > 110 mg/dL"]
    lines = spark.createDataFrame([(t,) for t in text], "value string")
    got = {tuple(r) for r in lab_rules_from_text(lines).collect()}
    assert got == {("hba1c", 6.0, True), ("glucose", 110.0, False), ("glucose, serum", 110.0, False)}


def test_criteria_from_csv_files(spark, tmp_path):
    from cohort_engine.criteria.model import criteria_sets_from_csv
    from cohort_engine.operators.criteria_tables import matching_entries

    # Small criteria files in the published layout, made up for the test.
    (tmp_path / "dx.csv").write_bytes(
        b'790.21,Impaired fasting glucose\r\n648.81,"Abnormal glucose tolerance of mother, with delivery"\r\n250.*,Diabetes (all)'
    )
    (tmp_path / "med.csv").write_bytes(b"Metformin\r\nglucatrol \r\n\"insulin,ultralente\"\r\n")
    dx = criteria_sets_from_csv(spark, str(tmp_path / "dx.csv"), "DM_RELATED_DX")
    med = criteria_sets_from_csv(spark, str(tmp_path / "med.csv"), "T2DM_MED", normalize=True)
    assert {tuple(r) for r in dx.collect()} == {
        ("DM_RELATED_DX", "790.21", "exact"), ("DM_RELATED_DX", "648.81", "exact"), ("DM_RELATED_DX", "250.", "prefix")
    }
    names = ["metformin", "Metformin", "glucatrol", "insulin,ultralente", "250.00", "250", "648.81", "648.8", None]
    found = matching_entries(spark.createDataFrame([(n,) for n in names], "name string"), dx.unionByName(med))
    assert {(r.name, r.set_name, r.entry) for r in found.collect()} == {
        ("metformin", "T2DM_MED", "metformin"), ("glucatrol", "T2DM_MED", "glucatrol"), ("insulin,ultralente", "T2DM_MED", "insulin,ultralente"),
        ("250.00", "DM_RELATED_DX", "250.*"), ("648.81", "DM_RELATED_DX", "648.81"),
    }


def test_rows_of_one_patient_are_joined_in_several_tasks(spark):
    from cohort_engine.operators import cohorts

    rows = spark.range(4000).selectExpr("if(id % 4 = 0, concat('p', id), 'hot') patient_id", "id value")
    hot = spark.createDataFrame([("hot",), ("hot",)], "patient_id string")
    other = spark.createDataFrame([("p4",)], "patient_id string")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        for kept in (cohorts.semi_join_patients(rows, hot), cohorts.anti_join_patients(rows, other)):
            found = kept.where("patient_id = 'hot'").selectExpr("value", "spark_partition_id() task").collect()
            assert len(found) == len({r.value for r in found}) == 3000
            assert len({r.task for r in found}) > 1
        assert cohorts.anti_join_patients(rows, other).count() == 3999
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
