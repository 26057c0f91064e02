"""Study jobs: criteria checked against the data, the cohort registry and matched pairs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohort_engine.criteria import DIABETES_CRITERIA
from cohort_engine.operators import (
    clustering, criteria_tables, features, follow_up, growth, matched_pairs, metrics, near_misses, phenotype, prediction, release, treatment,
)
from cohort_engine.operators.events import events_long
from cohort_engine.operators.filters import id_divisible
from cohort_engine.operators.upsert import VersionedTable
from cohort_engine.plans.extract import Extract
from cohort_engine.plans.labelling import criteria_hits_of, criteria_tables_of
from cohort_engine.storage import write_and_read

log = logging.getLogger(__name__)

#: Patients whose id is divisible by this are kept from the model and scored by it.
HELD_OUT_MODULO = 5


def _criteria(ex: Extract, job: str, sets: DataFrame | None, rules: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The given criteria tables; those of the diabetes preset where one is missing."""
    if sets is None or rules is None:
        preset = criteria_tables_of(ex, DIABETES_CRITERIA, job)
        sets, rules = (preset[0] if sets is None else sets), (preset[1] if rules is None else rules)
    return sets, rules


def criteria_matches(spark: SparkSession, data_dir: str, sets: DataFrame | None = None, rules: DataFrame | None = None) -> DataFrame:
    """Events and patients that each labelling criterion matches, zeros included, so that dead or misspelt entries show."""
    ex = Extract(spark, data_dir)
    sets, rules = _criteria(ex, "criteria_matches", sets, rules)
    hits = criteria_hits_of(ex, sets, rules, "criteria_matches")
    return criteria_tables.criteria_matches(hits, criteria_tables.criteria_entries(sets, rules))


def criteria_impact(spark: SparkSession, data_dir: str, sets: DataFrame | None = None, rules: DataFrame | None = None) -> DataFrame:
    """How many patients change cohort when one criterion is taken out, and the cohorts that result."""
    ex = Extract(spark, data_dir)
    sets, rules = _criteria(ex, "criteria_impact", sets, rules)
    hits = criteria_hits_of(ex, sets, rules, "criteria_impact")
    labelled = write_and_read(spark, criteria_tables.labelled_hits(hits), ex.location("criteria_impact/labelled_hits"))
    return criteria_tables.criteria_impact(labelled, criteria_tables.criteria_entries(sets, rules))


def _registry(ex: Extract, job: str) -> DataFrame:
    """The registry as a new snapshot of the job's registry table. Readers keep
    the last complete one, so a failed run leaves it in place."""
    registry = matched_pairs.cohort_registry(ex.diagnoses, ex.medications, ex.labs, ex.criteria)
    table = VersionedTable(ex.spark, ex.location(f"{job}/registry"), registry.schema)
    return table.snapshot(table.merge(registry, lambda _, new: new))


def cohort_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cohorts in one written table: how and when each patient qualified, and over what time they were seen."""
    return _registry(Extract(spark, data_dir), "cohort_registry")


def _pairs(ex: Extract, job: str) -> DataFrame:
    return write_and_read(ex.spark, matched_pairs.matched_controls(_registry(ex, job)), ex.location(f"{job}/pairs"))


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A control of its own for each case, first seen in the same year and with a similar number of events."""
    return _pairs(Extract(spark, data_dir), "matched_controls")


def _baseline(ex: Extract, job: str) -> DataFrame:
    ex = ex.with_written_events(job)
    return matched_pairs.baseline_features(_pairs(ex, job), events_long(ex.diagnoses, ex.medications, ex.labs))


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of cases and their matched controls from events before the case's first type 2 diagnosis."""
    return _baseline(Extract(spark, data_dir), "baseline_features").drop("pair")


def early_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses, medicines and lab tests that cases had more often than their controls before the diagnosis."""
    return matched_pairs.early_signs(_baseline(Extract(spark, data_dir), "early_signs"))


def case_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out patients with their chance of being a case, learned from the others' records before diagnosis.

    The model is saved in the job's folder, and the area under the ROC curve is
    logged and written beside it.
    """
    ex = Extract(spark, data_dir)
    baseline = _baseline(ex, "case_prediction").withColumn("held_out", id_divisible(HELD_OUT_MODULO))
    baseline = write_and_read(spark, baseline, ex.location("case_prediction/baseline"))
    scored, area = prediction.predict_cases(baseline, ex.location("case_prediction"))
    log.info("area under the ROC curve on held-out patients: %s", area)
    write_and_read(spark, spark.createDataFrame([(area,)], "area_under_roc double"), ex.location("case_prediction/metrics"))
    return scored


def cohort_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of each cohort month by month as events accumulated, and how many joined or left."""
    ex = Extract(spark, data_dir).with_written_events("cohort_growth")
    return growth.cohort_growth(ex.diagnoses, ex.medications, ex.labs, ex.criteria)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common every feature is in each patient cluster, compared with all patients.

    Clusters come from k-means over the scaled and projected feature vectors; each
    patient's cluster is written to a table.
    """
    ex = Extract(spark, data_dir)
    place = lambda table: ex.location(f"cluster_profile/{table}")
    tuples = write_and_read(spark, ex.feature_tuples, place("feature_tuples"))
    index = features.feature_index(tuples)
    projection = clustering.fit_sparse_projection(features.sparse_vectors(tuples, index))
    projected = clustering.project_sparse(spark, projection, features.indexed_feature_tuples(tuples, index))
    projected = write_and_read(spark, projected, place("patients_projected"))
    clusters = clustering.assign(projected, "patient_id", ("kmeans",))["kmeans"]
    return metrics.cluster_profile(write_and_read(spark, clusters, place("assignments")), tuples)


def criteria_near_misses(spark: SparkSession, data_dir: str, sets: DataFrame | None = None, rules: DataFrame | None = None) -> DataFrame:
    """Codes, drugs and lab tests that a labelling criterion misses only for their spelling, with the patients affected."""
    ex = Extract(spark, data_dir)
    sets, rules = _criteria(ex, "criteria_near_misses", sets, rules)
    counts = near_misses.name_counts(events_long(ex.diagnoses, ex.medications, ex.labs))
    names = write_and_read(spark, counts, ex.location("criteria_near_misses/names"))
    return near_misses.criteria_near_misses(names, criteria_tables.criteria_entries(sets.where("match_type = 'exact'"), rules))


def _treated_cases(ex: Extract, job: str) -> tuple[DataFrame, DataFrame]:
    """The cases and the first orders of their type 2 drugs, both written."""
    cases = write_and_read(ex.spark, phenotype.cohort_members(ex.labels, phenotype.CASE), ex.location(f"{job}/cases"))
    return cases, write_and_read(ex.spark, treatment.treatment_starts(cases, ex.medications, ex.criteria), ex.location(f"{job}/starts"))


def treatment_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """In what order cases were started on their type 2 diabetes drugs, and how many followed each path."""
    cases, starts = _treated_cases(Extract(spark, data_dir), "treatment_pathways")
    return treatment.treatment_pathways(cases, starts, cases.count())


def treatment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """HbA1c of cases before and after they started each type 2 diabetes drug."""
    ex = Extract(spark, data_dir)
    return treatment.treatment_response(_treated_cases(ex, "treatment_response")[1], ex.labs)


def time_to_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon patients with a first abnormal lab receive a type 2 diagnosis, month by month."""
    ex = Extract(spark, data_dir)
    return follow_up.time_to_diagnosis(ex.diagnoses, ex.medications, ex.labs, ex.criteria)


def new_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each diagnosis newly appears in cases and in their matched controls, per year of follow-up."""
    ex = Extract(spark, data_dir)
    registry = _registry(ex, "new_conditions")
    pairs = write_and_read(spark, matched_pairs.matched_controls(registry), ex.location("new_conditions/pairs"))
    return follow_up.new_conditions(pairs, registry, ex.diagnoses)


def deidentified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events for outside research, without patient ids, true dates or rare names.

    The released events are written to the job's folder. The key table lies in a
    folder of its own and is kept: another run gives every patient the same key
    and shift.
    """
    ex = Extract(spark, data_dir).with_written_events("deidentified_events/identified")
    events = events_long(ex.diagnoses, ex.medications, ex.labs)
    table = VersionedTable(spark, ex.location("release_keys"), StructType.fromDDL(release.KEYS_SCHEMA))
    keys = table.snapshot(table.merge(events.select("patient_id", F.lit(None).alias("patient_key"), F.lit(None).alias("shift_days")), release.with_new_patients))
    place = lambda table: ex.location(f"deidentified_events/identified/{table}")
    doubtful = write_and_read(spark, release.doubtful_names(events), place("doubtful_names"))
    rare = write_and_read(spark, release.rare_names(events, doubtful), place("rare_names"))
    return write_and_read(spark, release.deidentified_events(events, keys, rare=rare), ex.location("deidentified_events/released"))
