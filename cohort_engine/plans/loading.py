"""Load jobs: raw feeds to event tables, plus the checks and side tables of the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_engine.functions import epoch_seconds as epoch_expr
from cohort_engine.functions import normalize_name as normalize_expr
from cohort_engine.functions import parse_feed_date, parse_number as parse_number_expr
from cohort_engine.operators import events, quality
from cohort_engine.operators.upsert import VersionedTable, encounter_winners
from cohort_engine.plans.extract import Extract
from cohort_engine.sources import delimited
from cohort_engine.storage import write_and_read


def diagnosis_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosis code with its patient and time, from its encounter."""
    return Extract(spark, data_dir).diagnoses


def medication_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every medication order as an event with a normalized drug name."""
    return Extract(spark, data_dir).medications


def lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results with a usable value as events with normalized test names."""
    return Extract(spark, data_dir).labs


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load job: write the three event tables and return them as one long table."""
    ex = Extract(spark, data_dir)
    dx = write_and_read(spark, ex.diagnoses, ex.location("diagnosis_events"))
    med = write_and_read(spark, ex.medications, ex.location("medication_events"))
    lab = write_and_read(spark, ex.labs, ex.location("lab_events"))
    return events.events_long(dx, med, lab)


def filter_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lab rows whose value text is neither null nor empty."""
    return events.missing_values_filtered(Extract(spark, data_dir).lab_results)


def orphan_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis rows whose encounter is missing."""
    ex = Extract(spark, data_dir)
    return events.orphan_diagnoses(ex.encounter_dx, ex.encounters)


def lab_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows that cannot become events, with reasons, written to the
    quarantine table beside the lab events table of the load job."""
    ex = Extract(spark, data_dir)
    return write_and_read(spark, events.lab_quarantine(ex.lab_results), ex.location("lab_quarantine"))


def raw_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each ingest check, per raw table and problem."""
    return quality.raw_feed_validation(Extract(spark, data_dir).feeds)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab and medication rows that arrived over seven days late, per table and month."""
    ex = Extract(spark, data_dir)
    return quality.late_arrivals(ex.lab_results, ex.medication_orders)


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw drug and lab test name with its normalized form."""
    ex = Extract(spark, data_dir)
    drugs = ex.medication_orders.select(F.lit("medication").alias("source"), F.col("drug_name").alias("raw_name"))
    tests = ex.lab_results.select(F.lit("lab").alias("source"), F.col("result_name").alias("raw_name"))
    names = drugs.unionByName(tests).where(F.col("raw_name").isNotNull()).distinct()
    return names.select("source", "raw_name", normalize_expr("raw_name").alias("normalized"))


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw lab value text with its number, or null."""
    labs = Extract(spark, data_dir).lab_results
    raw = labs.select(F.col("numeric_result").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", parse_number_expr("raw").alias("value"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw time text, validated against the strict feed pattern."""
    ex = Extract(spark, data_dir)
    raw = (
        ex.encounters.select(F.col("encounter_datetime").alias("raw"))
        .unionByName(ex.lab_results.select(F.col("date_resulted").alias("raw")))
        .unionByName(ex.medication_orders.select(F.col("order_date").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return raw.select("raw", parse_feed_date("raw").alias("day"))


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each medication event's time as fractional epoch seconds."""
    meds = Extract(spark, data_dir).medications
    return meds.select("patient_id", "ts", epoch_expr("ts").alias("epoch"))


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw lab feed through header CSV files with text-only columns."""
    ex = Extract(spark, data_dir)
    location = ex.location("lab_results_csv")
    delimited.write_header_csv(ex.lab_results, location)
    return delimited.read_header_csv(spark, location, ex.lab_results.schema)


def encounter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the encounter messages into the current encounters table; latest arrival wins."""
    ex = Extract(spark, data_dir)
    table = VersionedTable(spark, ex.location("encounters_current"), ex.encounters.schema)
    table.merge(ex.encounters, encounter_winners)
    return table.current()
