"""Raw feeds to typed event tables.

* diagnoses:   ``patient_id string, ts timestamp, code string``
* medications: ``patient_id string, ts timestamp, medicine string``
* labs:        ``patient_id string, ts timestamp, result_name string, value double``

Ids and codes stay exactly as sent. Times follow the time rule of
:func:`~cohort_engine.functions.parse_instant`. Everything is a projection,
filter or one equi-join, so Catalyst prunes the feed columns, pushes the
filters into the scan and keeps the work inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.functions import normalize_name, parse_instant, parse_number, value_problem

DIAGNOSIS_COLUMNS = ["patient_id", "ts", "code"]
MEDICATION_COLUMNS = ["patient_id", "ts", "medicine"]
LAB_COLUMNS = ["patient_id", "ts", "result_name", "value"]


def diagnosis_events(encounter_dx: DataFrame, encounters: DataFrame) -> DataFrame:
    """Give every diagnosis code its patient and time.

    Inner equi-join on ``encounter_id``: one row per matching pair, so repeated
    or re-sent encounters repeat their codes, and codes of missing encounters
    drop out (see :func:`orphan_diagnoses`). Codes are not trimmed or
    case-folded.
    """
    enc = encounters.select(
        "encounter_id",
        F.col("member_id").alias("patient_id"),
        parse_instant("encounter_datetime").alias("ts"),
    )
    dx = encounter_dx.select("encounter_id", F.col("code_id").alias("code"))
    return dx.join(enc, "encounter_id", "inner").select(*DIAGNOSIS_COLUMNS)


def orphan_diagnoses(encounter_dx: DataFrame, encounters: DataFrame) -> DataFrame:
    """Diagnosis rows whose encounter is missing; the diagnosis load drops them."""
    ids = encounters.select("encounter_id").distinct()
    return encounter_dx.select("encounter_id", "code_id").join(ids, "encounter_id", "left_anti")


def medication_events(medication_orders: DataFrame) -> DataFrame:
    """One event per order, nothing filtered; drug names are normalized."""
    return medication_orders.select(
        F.col("member_id").alias("patient_id"),
        parse_instant("order_date").alias("ts"),
        normalize_name("drug_name").alias("medicine"),
    )


def missing_values_filtered(lab_results: DataFrame) -> DataFrame:
    """Raw lab rows whose value text is neither null nor empty."""
    v = F.col("numeric_result")
    return lab_results.where(v.isNotNull() & (v != ""))


def lab_events(lab_results: DataFrame) -> DataFrame:
    """Lab rows with a usable numeric value, as events with normalized names.

    Rows whose value does not parse (null, empty, blank, bounds, words) are
    dropped here and kept by :func:`lab_quarantine`. NaN values stay.
    """
    parsed = lab_results.select(
        F.col("member_id").alias("patient_id"),
        parse_instant("date_resulted").alias("ts"),
        normalize_name("result_name").alias("result_name"),
        parse_number("numeric_result").alias("value"),
    )
    return parsed.where(F.col("value").isNotNull())


def lab_quarantine(lab_results: DataFrame) -> DataFrame:
    """The raw lab rows that :func:`lab_events` drops, each with its reason."""
    return lab_results.select(
        "member_id",
        "date_resulted",
        "result_name",
        "numeric_result",
        "loaded_at",
        value_problem("numeric_result").alias("reason"),
    ).where(F.col("reason").isNotNull())


def events_long(diagnoses: DataFrame, medications: DataFrame, labs: DataFrame) -> DataFrame:
    """The three event tables as one long table ``(domain, patient_id, ts, name, value)``."""
    null_value = F.lit(None).cast("double")
    return (
        diagnoses.select(
            F.lit("diagnosis").alias("domain"), "patient_id", "ts",
            F.col("code").alias("name"), null_value.alias("value"),
        )
        .unionByName(
            medications.select(
                F.lit("medication").alias("domain"), "patient_id", "ts",
                F.col("medicine").alias("name"), null_value.alias("value"),
            )
        )
        .unionByName(
            labs.select(
                F.lit("lab").alias("domain"), "patient_id", "ts",
                F.col("result_name").alias("name"), "value",
            )
        )
    )

