"""Case-control studies: the cohort registry, matched pairs and what differs between them.

Pairs are compared on events before the case's first type 2 diagnosis, so no
later knowledge leaks into the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.criteria import DIABETES_CRITERIA, Criteria
from cohort_engine.functions import utc_date
from cohort_engine.operators.cohorts import join_sliced
from cohort_engine.operators.phenotype import CASE, CONTROL, patient_facts
from cohort_engine.operators.ranking import ranked_within

REGISTRY_SCHEMA = "patient_id string, label int, reason string, index_ts timestamp, first_ts timestamp, last_ts timestamp, events bigint"
CASE_REASONS = {1: "no_t1_med", 2: "t1_med_only", 3: "t2_med_first"}


def cohort_registry(diagnoses: DataFrame, medications: DataFrame, labs: DataFrame, criteria: Criteria = DIABETES_CRITERIA) -> DataFrame:
    """All cohorts in one table, one row per patient.

    ``reason`` is how the patient qualified: the case path, ``control`` or
    ``other``. ``index_ts`` is the first type 2 diagnosis of a case and the first
    glucose test of a control. ``first_ts`` and ``last_ts`` span the patient's
    events and ``events`` counts them, events without a time included. Labels
    and times come from one grouping of all events.
    """
    facts = patient_facts(
        diagnoses, medications, labs, criteria,
        extra=[
            F.min(F.when(F.col("t2_dx"), F.col("ts"))).alias("first_t2_dx"),
            F.min(F.when(F.col("glucose"), F.col("ts"))).alias("first_glucose"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("events"),
        ],
    )
    is_case, is_control = F.col("label") == CASE, F.col("label") == CONTROL
    reason = F.when(is_control, F.lit("control"))
    for path, name in CASE_REASONS.items():
        reason = reason.when(F.col("case_path") == path, F.lit(name))
    return facts.select(
        "patient_id",
        F.col("label").cast("int").alias("label"),
        reason.otherwise(F.lit("other")).alias("reason"),
        F.when(is_case, F.col("first_t2_dx")).when(is_control, F.col("first_glucose")).alias("index_ts"),
        "first_ts", "last_ts", "events",
    )


def matched_controls(registry: DataFrame) -> DataFrame:
    """Give each case a control of its own: ``case_id``, ``control_id``, ``index_ts`` of the case.

    Patients are grouped by the UTC year of their first event and by the power of
    two below their number of events. In a group, the i-th case and the i-th
    control in the order of their ids form a pair; cases beyond the last control
    have a null ``control_id``. Cases without ``index_ts`` and controls without
    ``first_ts`` take no part.
    """
    wanted = ((F.col("label") == CASE) & F.col("index_ts").isNotNull()) | ((F.col("label") == CONTROL) & F.col("first_ts").isNotNull())
    people = registry.where(wanted).select(
        "patient_id", "label", "index_ts", F.year(utc_date("first_ts")).alias("year"), F.length(F.bin("events")).alias("size_class")
    )
    ranked = ranked_within(people, ["year", "size_class", "label"], "patient_id")
    group = ["year", "size_class", "rank"]
    controls = ranked.where(F.col("label") == CONTROL).select(*group, F.col("patient_id").alias("control_id"))
    cases = ranked.where(F.col("label") == CASE).select(*group, F.col("patient_id").alias("case_id"), "index_ts")
    return cases.join(controls, group, "left").select("case_id", "control_id", "index_ts")


def baseline_features(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Features of both patients of each complete pair from events before its ``index_ts``.

    ``events`` is the long event table ``(domain, patient_id, ts, name, value)``.
    One row per patient, ``domain`` and ``feature``: ``value`` counts diagnoses
    and orders and averages lab values that are not NaN. ``pair`` is the id of the
    pair's case and ``label`` tells case (1) and control (2) apart. Events
    without a time or a name don't count.
    """
    members = F.array(*[
        F.struct(F.col(end).alias("patient_id"), F.lit(label).alias("label")) for end, label in (("case_id", CASE), ("control_id", CONTROL))
    ])
    subjects = pairs.where("control_id is not null").select(F.col("case_id").alias("pair"), "index_ts", F.inline(members))
    named = events.where("ts is not null and name is not null and not coalesce(isnan(value), false)")
    before = join_sliced(named, subjects, "inner").where("ts < index_ts")
    found = before.groupBy("pair", "patient_id", "label", "domain", F.col("name").alias("feature")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("value").alias("mean")
    )
    value = F.when(F.col("domain") == "lab", F.col("mean")).otherwise(F.col("n"))
    return found.select("pair", "patient_id", "label", "domain", "feature", value.alias("value"))


def early_signs(baseline: DataFrame) -> DataFrame:
    """Per feature, in how many pairs both patients, only the case or only the control has it.

    ``odds_ratio`` and ``chi2`` are those of matched pairs; they are null where
    their divisor is 0.
    """
    by_pair = baseline.groupBy("pair", "domain", "feature").agg(
        F.bool_or(F.col("label") == CASE).alias("of_case"), F.bool_or(F.col("label") == CONTROL).alias("of_control")
    )
    counts = by_pair.groupBy("domain", "feature").agg(
        F.count_if(F.col("of_case") & F.col("of_control")).alias("in_both"),
        F.count_if(F.col("of_case") & ~F.col("of_control")).alias("case_only"),
        F.count_if(F.col("of_control") & ~F.col("of_case")).alias("control_only"),
    )
    more, less = F.col("case_only").cast("double"), F.col("control_only").cast("double")
    return counts.select("*", F.try_divide(more, less).alias("odds_ratio"), F.try_divide((more - less) * (more - less), more + less).alias("chi2"))
