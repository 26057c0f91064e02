"""Streaming jobs run over one extract: each reads the feeds as streams,
processes everything that has arrived (``availableNow``) and returns the
resulting table.

Stream folders (sinks, state, checkpoints) sit under the workspace in a fixed
folder per extract, so a job called again, also by a new application, resumes
from its saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from cohort_engine.operators.upsert import VersionedTable
from cohort_engine.plans.extract import Extract
from cohort_engine.streaming import jobs
from cohort_engine.streaming.sources import stream_files, stream_table

LAB_EVENTS_SCHEMA = StructType(
    [
        StructField("patient_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("result_name", StringType()),
        StructField("value", DoubleType()),
    ]
)
MEDICATION_EVENTS_SCHEMA = StructType(
    [StructField("patient_id", StringType()), StructField("ts", TimestampType()), StructField("medicine", StringType())]
)


def _root(spark: SparkSession, data_dir: str, job: str) -> str:
    return Extract(spark, data_dir).location(f"streams/{job}")


def stream_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results streamed into the lab events table (bad rows to quarantine)."""
    root = _root(spark, data_dir, "lab_events")
    queries = jobs.start_lab_events(
        stream_table(spark, data_dir, "lab_results"), f"{root}/lab_events", f"{root}/lab_quarantine", f"{root}/checkpoints"
    )
    jobs.await_all(queries)
    return jobs.read_sink(spark, f"{root}/lab_events", LAB_EVENTS_SCHEMA)


def stream_medication_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medication orders streamed into the medication events table."""
    root = _root(spark, data_dir, "medication_events")
    queries = jobs.start_medication_events(
        stream_table(spark, data_dir, "medication_orders"), f"{root}/medication_events", f"{root}/checkpoints"
    )
    jobs.await_all(queries)
    return jobs.read_sink(spark, f"{root}/medication_events", MEDICATION_EVENTS_SCHEMA)


def _diagnosis_sink(spark: SparkSession, data_dir: str) -> str:
    root = _root(spark, data_dir, "diagnosis_events")
    queries = jobs.start_diagnosis_events(
        stream_table(spark, data_dir, "encounter_dx"),
        stream_table(spark, data_dir, "encounters"),
        f"{root}/diagnosis_events",
        f"{root}/checkpoints",
    )
    jobs.await_all(queries)
    return f"{root}/diagnosis_events"


def stream_diagnosis_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis codes joined to encounters as both arrive, appended to the diagnosis events table."""
    return jobs.read_sink(spark, _diagnosis_sink(spark, data_dir), jobs.DIAGNOSIS_EVENTS_SCHEMA)


def lab_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab events and distinct patients per UTC result day, kept current as rows arrive."""
    root = _root(spark, data_dir, "lab_arrivals_by_day")
    queries = jobs.start_lab_arrivals_by_day(stream_table(spark, data_dir, "lab_results"), f"{root}/table", f"{root}/checkpoints")
    jobs.await_all(queries)
    return jobs.read_lab_arrivals_by_day(spark, f"{root}/table")


def _phenotype_refresh(spark: SparkSession, data_dir: str) -> tuple[VersionedTable, str]:
    dx_sink = _diagnosis_sink(spark, data_dir)
    root = _root(spark, data_dir, "phenotype_refresh")
    table = VersionedTable(spark, f"{root}/phenotype_labels", jobs.LABELS_SCHEMA)
    queries = jobs.start_phenotype_refresh(
        stream_files(spark, dx_sink, jobs.DIAGNOSIS_EVENTS_SCHEMA),
        stream_table(spark, data_dir, "medication_orders"),
        stream_table(spark, data_dir, "lab_results"),
        table,
        f"{root}/checkpoints",
        audit=f"{root}/label_changes",
    )
    jobs.await_all(queries)
    return table, f"{root}/label_changes"


def incremental_phenotype_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label table kept current from streams of the four feeds."""
    table, _ = _phenotype_refresh(spark, data_dir)
    return table.current()


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit trail of the incremental labelling: per batch, the patients
    whose label changed, with the old label (null for a first label) and the new."""
    _, audit = _phenotype_refresh(spark, data_dir)
    return jobs.read_label_changes(spark, audit)


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table kept current from streams of the four feeds."""
    dx_sink = _diagnosis_sink(spark, data_dir)
    root = _root(spark, data_dir, "feature_refresh")
    table = VersionedTable(spark, f"{root}/feature_tuples", jobs.FEATURES_SCHEMA)
    queries = jobs.start_feature_refresh(
        stream_files(spark, dx_sink, jobs.DIAGNOSIS_EVENTS_SCHEMA),
        stream_table(spark, data_dir, "medication_orders"),
        stream_table(spark, data_dir, "lab_results"),
        table,
        f"{root}/checkpoints",
    )
    jobs.await_all(queries)
    return table.current().select("patient_id", "feature", "value")


def undiagnosed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with abnormal labs on two or more days and no diabetes diagnosis, kept
    current from streams of labs, encounters and diagnosis codes."""
    dx_sink = _diagnosis_sink(spark, data_dir)
    root = _root(spark, data_dir, "undiagnosed_refresh")
    table = VersionedTable(spark, f"{root}/undiagnosed_patients", jobs.UNDIAGNOSED_SCHEMA)
    queries = jobs.start_undiagnosed_refresh(
        stream_files(spark, dx_sink, jobs.DIAGNOSIS_EVENTS_SCHEMA), stream_table(spark, data_dir, "lab_results"), table, f"{root}/checkpoints"
    )
    jobs.await_all(queries)
    return table.current()
