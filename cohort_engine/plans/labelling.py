"""Labelling jobs: patient facts, case paths, controls, labels and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_engine.criteria import DIABETES_CRITERIA, DIABETES_FILE_CRITERIA, Criteria
from cohort_engine.operators import cohorts, criteria_tables, events, filters, phenotype
from cohort_engine.plans.extract import Extract
from cohort_engine.sources.feeds import RawFeeds
from cohort_engine.storage import write_and_read


def label_feeds(feeds: RawFeeds, criteria: Criteria = DIABETES_CRITERIA) -> DataFrame:
    """Labels of every patient of raw feeds given as DataFrames."""
    dx = events.diagnosis_events(feeds.encounter_dx, feeds.encounters)
    med = events.medication_events(feeds.medication_orders)
    lab = events.lab_events(feeds.lab_results)
    return phenotype.phenotype_labels(phenotype.patient_facts(dx, med, lab, criteria))


def cohort_sizes_of_feeds(feeds: RawFeeds, criteria: Criteria = DIABETES_CRITERIA) -> DataFrame:
    """Cohort sizes (exactly three rows) of raw feeds given as DataFrames."""
    return phenotype.cohort_sizes(label_feeds(feeds, criteria))


def patient_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient seen in any event table, with the tables that mention them."""
    return phenotype.patient_universe(Extract(spark, data_dir).facts)


def patient_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every true-or-false fact the labelling rule needs, per patient."""
    return phenotype.patient_flags(Extract(spark, data_dir).facts)


def first_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's earliest type 1 and type 2 diabetes drug orders."""
    return phenotype.first_order_time(Extract(spark, data_dir).medications)


def precedence_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose first type 2 drug order precedes their first type 1 order."""
    return phenotype.precedence(phenotype.first_order_time(Extract(spark, data_dir).medications))


def case_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with a type 2 and no type 1 diabetes diagnosis."""
    return phenotype.case_candidates(Extract(spark, data_dir).diagnoses)


def _case_facts(ex: Extract) -> DataFrame:
    return phenotype.patient_facts(ex.diagnoses, ex.medications, None, ex.criteria)


def case_no_t1_med(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case path 1: candidates who never had a type 1 drug."""
    return phenotype.case_path_patients(_case_facts(Extract(spark, data_dir)), 1)


def case_t1_med_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case path 2: candidates with a type 1 drug and no type 2 drug."""
    return phenotype.case_path_patients(_case_facts(Extract(spark, data_dir)), 2)


def case_t2_med_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case path 3: candidates on both drug classes, type 2 strictly first."""
    return phenotype.case_path_patients(_case_facts(Extract(spark, data_dir)), 3)


def control_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """A glucose test, no abnormal lab and no diabetes-related diagnosis."""
    ex = Extract(spark, data_dir)
    return phenotype.control_patients(phenotype.patient_facts(ex.diagnoses, None, ex.labs, ex.criteria))


def other_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients who are neither case nor control."""
    return phenotype.cohort_members(Extract(spark, data_dir).labels, phenotype.OTHER)


def phenotype_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole labelling job: one label per patient, written to the label table."""
    ex = Extract(spark, data_dir)
    return write_and_read(spark, ex.labels, ex.location("phenotype_labels"))


def criteria_tables_of(ex: Extract, criteria: Criteria, job: str) -> tuple[DataFrame, DataFrame]:
    """Criteria written as the job's two tables and read back: code and drug sets, and lab rules."""
    return (
        write_and_read(ex.spark, criteria.sets_table(ex.spark), ex.location(f"{job}/code_and_drug_sets")),
        write_and_read(ex.spark, criteria.rules_table(ex.spark), ex.location(f"{job}/lab_rules")),
    )


def criteria_hits_of(ex: Extract, sets: DataFrame, rules: DataFrame, job: str) -> DataFrame:
    """The extract's events joined to criteria tables: see :func:`~cohort_engine.operators.criteria_tables.criteria_hits`."""
    names = ex.encounter_dx.selectExpr("code_id as name").union(ex.medications.selectExpr("medicine as name"))
    # Written, so that Spark knows its size when it joins the events to it.
    entries = write_and_read(ex.spark, criteria_tables.matching_entries(names, sets), ex.location(f"{job}/matching_entries"))
    return criteria_tables.criteria_hits(ex.diagnoses, ex.medications, ex.labs, entries, rules)


def phenotype_labels_file_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels by the same rule with the criteria file's related-code list, read
    from criteria tables and written to a label table of its own."""
    ex, job = Extract(spark, data_dir), "phenotype_labels_file_criteria"
    hits = criteria_hits_of(ex, *criteria_tables_of(ex, DIABETES_FILE_CRITERIA, job), job)
    labels = phenotype.phenotype_labels(criteria_tables.labelled_hits(hits))
    return write_and_read(spark, labels, ex.location(f"{job}/labels"))


def cohort_members(spark: SparkSession, data_dir: str, k: int = phenotype.CASE) -> DataFrame:
    """The members of one cohort, the cases by default."""
    return phenotype.cohort_members(Extract(spark, data_dir).labels, k)


def cohort_first_diagnosis_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment onset: per case, the days from the first diagnosis, of any kind and
    of type 2 diabetes, to the first type 2 drug order."""
    ex = Extract(spark, data_dir)
    return phenotype.treatment_onset(phenotype.cohort_members(ex.labels, phenotype.CASE), ex.diagnoses, ex.medications, ex.criteria)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per cohort: exactly three rows."""
    return phenotype.cohort_sizes(Extract(spark, data_dir).labels)


def case_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per path: exactly three rows."""
    return phenotype.case_path_counts(Extract(spark, data_dir).facts)


def glucose_tested_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients with a glucose test and their test counts."""
    return cohorts.glucose_tested_patients(Extract(spark, data_dir).labs)


def medication_only_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients known only from medication orders."""
    ex = Extract(spark, data_dir)
    return cohorts.medication_only_patients(ex.medications, ex.diagnoses, ex.labs)


def case_candidate_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab events of case candidates."""
    ex = Extract(spark, data_dir)
    return cohorts.semi_join_patients(ex.labs, phenotype.case_candidates(ex.diagnoses, ex.criteria))


def labs_without_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab events of patients with no diagnosis event."""
    ex = Extract(spark, data_dir)
    return cohorts.labs_without_diagnoses(ex.labs, ex.diagnoses)


def cohort_lab_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean glucose value per cohort, over lab rows."""
    ex = Extract(spark, data_dir)
    return cohorts.cohort_lab_mean(ex.labs, ex.labels)


def cohort_drug_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort's patients ever ordered each medicine."""
    ex = Extract(spark, data_dir)
    return cohorts.cohort_drug_prevalence(ex.medications, ex.labels, phenotype.cohort_sizes(ex.labels))


def cohort_code_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort's patients carrying each diagnosis code."""
    ex = Extract(spark, data_dir)
    return cohorts.cohort_code_prevalence(ex.diagnoses, ex.labels, phenotype.cohort_sizes(ex.labels))


def cohort_lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and lab test: patients, rows, mean and estimated median and 90th percentile."""
    ex = Extract(spark, data_dir)
    return cohorts.cohort_lab_summary(ex.labs, ex.labels)


def codes_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's diagnosis codes, repeats kept."""
    return cohorts.codes_per_patient(Extract(spark, data_dir).diagnoses)


def medicines_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's distinct medicines."""
    return cohorts.medicines_per_patient(Extract(spark, data_dir).medications)


def filter_code_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis events with a type 2 diabetes code."""
    return filters.filter_code_set(Extract(spark, data_dir).diagnoses, "T2DM_DX")


def filter_code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis events in the 250. family."""
    return filters.filter_code_prefix(Extract(spark, data_dir).diagnoses, "250.")


def filter_name_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab events whose test name mentions glucose."""
    return filters.filter_name_contains(Extract(spark, data_dir).labs, "glucose")


def filter_abnormal_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab events over the abnormal threshold for their exact test name."""
    return filters.filter_abnormal_labs(Extract(spark, data_dir).labs)
