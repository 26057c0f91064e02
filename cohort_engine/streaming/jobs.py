"""Streaming jobs: event streams, per-day lab arrivals and incremental refreshes.

Each ``start_*`` function starts the streaming queries of one job and returns
them; ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to process what has arrived and stop, or
``{"processingTime": "1 minute"}`` to run continuously).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cohort_engine.criteria import DIABETES_CRITERIA, Criteria
from cohort_engine.functions import utc_date
from cohort_engine.operators import events, filters, phenotype
from cohort_engine.operators.upsert import VersionedTable, replace_by_key

DIAGNOSIS_EVENTS_SCHEMA = StructType(
    [
        StructField("patient_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("code", StringType()),
    ]
)
LABELS_SCHEMA = StructType([StructField("patient_id", StringType()), StructField("label", IntegerType())])
FEATURES_SCHEMA = StructType(
    [
        StructField("patient_id", StringType()),
        StructField("domain", StringType()),
        StructField("feature", StringType()),
        StructField("value", DoubleType()),
    ]
)
DAY_PAIRS_LOG_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("patient_id", StringType()),
        StructField("events", LongType()),
        StructField("batch_id", LongType()),
    ]
)
DAYS_LOG_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("events", LongType()),
        StructField("patients", LongType()),
        StructField("batch_id", LongType()),
    ]
)

DEFAULT_TRIGGER = {"availableNow": True}


def _append(df: DataFrame, sink: str, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**trigger)
        .start(sink)
    )


def start_lab_events(
    lab_stream: DataFrame, sink: str, quarantine: str, checkpoints: str, trigger: dict = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Lab results to lab events (appended to ``sink``) and the rows that do not
    parse to the quarantine table, each with exactly-once file output."""
    return [
        _append(events.lab_events(lab_stream), sink, f"{checkpoints}/lab_events", trigger, "lab_events"),
        _append(events.lab_quarantine(lab_stream), quarantine, f"{checkpoints}/lab_quarantine", trigger, "lab_quarantine"),
    ]


def start_medication_events(
    medication_stream: DataFrame, sink: str, checkpoints: str, trigger: dict = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Medication orders to medication events, appended exactly once."""
    return [
        _append(events.medication_events(medication_stream), sink, f"{checkpoints}/medication_events", trigger, "medication_events")
    ]


def start_diagnosis_events(
    dx_stream: DataFrame, encounter_stream: DataFrame, sink: str, checkpoints: str, trigger: dict = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Stream-stream inner join of diagnosis codes to encounters, whichever
    side arrives first. Both sides stay in the join state (no watermark), since
    a code may wait for its encounter indefinitely."""
    joined = events.diagnosis_events(dx_stream, encounter_stream)
    return [_append(joined, sink, f"{checkpoints}/diagnosis_events", trigger, "diagnosis_events")]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop (they stop by themselves with availableNow)."""
    for q in queries:
        q.awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The committed rows of a file sink (its log lists the committed files)."""
    return spark.read.schema(schema).parquet(sink)


# Per-day lab arrivals ------------------------------------------------------


def _day_pair_totals(lab_stream: DataFrame) -> DataFrame:
    labs = events.lab_events(lab_stream).where(F.col("ts").isNotNull())
    return labs.groupBy(utc_date("ts").alias("day"), "patient_id").agg(F.count(F.lit(1)).alias("events"))


def _latest(log: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    best = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *value_cols)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in value_cols])


def start_lab_arrivals_by_day(
    lab_stream: DataFrame, table_root: str, checkpoints: str, trigger: dict = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Keep per-day lab event and distinct patient counts current as rows arrive.

    The streaming aggregation keeps one running count per (day, patient) in
    its state, with no watermark, so late rows update their day however late
    they are. Each micro-batch writes the updated (day, patient) totals and
    the recomputed figures of the days it touched into logs partitioned by
    batch id; overwriting the batch's own partition makes a replay idempotent.
    """
    spark = lab_stream.sparkSession
    pairs_log, days_log = f"{table_root}/day_patients", f"{table_root}/days"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{pairs_log}/batch_id={batch_id}")
        reader = spark.read.schema(DAY_PAIRS_LOG_SCHEMA).option("basePath", pairs_log)
        history = reader.parquet(pairs_log).where(F.col("batch_id") <= batch_id)
        touched = batch.select("day").distinct()
        current = _latest(history.join(touched, "day", "left_semi"), ["day", "patient_id"], ["events"])
        days = current.groupBy("day").agg(
            F.sum("events").cast("bigint").alias("events"), F.count("patient_id").cast("bigint").alias("patients")
        )
        days.write.mode("overwrite").parquet(f"{days_log}/batch_id={batch_id}")

    query = (
        _day_pair_totals(lab_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoints}/lab_arrivals_by_day")
        .queryName("lab_arrivals_by_day")
        .foreachBatch(apply)
        .trigger(**trigger)
        .start()
    )
    return [query]


def read_lab_arrivals_by_day(spark: SparkSession, table_root: str) -> DataFrame:
    """The current per-day table: each day's figures from the latest batch that touched it."""
    log = spark.read.schema(DAYS_LOG_SCHEMA).option("basePath", f"{table_root}/days").parquet(f"{table_root}/days")
    return _latest(log, ["day"], ["events", "patients"])


# Incremental refreshes -------------------------------------------------------


def _upsert_batches(
    table: VersionedTable, keys: list[str], compare: list[str] | None, audit: str | None = None
):
    """A ``foreachBatch`` function merging each batch into ``table`` as snapshot
    ``batch_id + 1``; with ``compare``, only rows whose values changed are
    merged, and a batch that changes nothing writes no snapshot. With
    ``audit``, the changed rows and their previous values are written to
    ``audit/batch_id=<id>`` (overwritten on a replay of that batch)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        updates = batch.select(*table.schema.fieldNames())
        previous = [v for v in table.versions() if v < version]
        base = table.snapshot(previous[-1]) if previous else None
        if compare and base is not None:
            updates = updates.join(base, keys + compare, "left_anti")
        if audit and compare:
            if base is not None:
                old = base.select(*keys, *[F.col(c).alias(f"old_{c}") for c in compare])
                changes = updates.join(old, keys, "left")
            else:
                changes = updates.select(*keys, *compare, *[F.lit(None).cast(updates.schema[c].dataType).alias(f"old_{c}") for c in compare])
            changes.select(*keys, *[f"old_{c}" for c in compare], *compare).write.mode("overwrite").parquet(
                f"{audit}/batch_id={batch_id}"
            )
        if previous and updates.isEmpty():
            # Nothing changed: the newest snapshot stays the current table.
            return
        table.merge(updates, replace_by_key(keys), version=version)

    return apply


def start_phenotype_refresh(
    dx_events_stream: DataFrame,
    medication_stream: DataFrame,
    lab_stream: DataFrame,
    table: VersionedTable,
    checkpoints: str,
    trigger: dict = DEFAULT_TRIGGER,
    criteria: Criteria = DIABETES_CRITERIA,
    audit: str | None = None,
) -> list[StreamingQuery]:
    """Keep the label table current. Per-patient facts are a streaming
    aggregation (one state row per patient); each batch relabels the patients
    it updated and upserts only the labels that changed, recording each
    change (old and new label) under ``audit`` when given."""
    facts = phenotype.patient_facts(
        dx_events_stream, events.medication_events(medication_stream), events.lab_events(lab_stream), criteria
    )
    labels = phenotype.phenotype_labels(facts)
    query = (
        labels.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoints}/phenotype_refresh")
        .queryName("phenotype_refresh")
        .foreachBatch(_upsert_batches(table, ["patient_id"], ["label"], audit))
        .trigger(**trigger)
        .start()
    )
    return [query]


LABEL_CHANGES_SCHEMA = StructType(
    [
        StructField("patient_id", StringType()),
        StructField("old_label", IntegerType()),
        StructField("label", IntegerType()),
        StructField("batch_id", LongType()),
    ]
)


def read_label_changes(spark: SparkSession, audit: str) -> DataFrame:
    """The recorded label changes: ``(batch_id, patient_id, old_label, new_label)``;
    ``old_label`` is null for a patient's first label."""
    log = spark.read.schema(LABEL_CHANGES_SCHEMA).option("basePath", audit).parquet(audit)
    return log.select("batch_id", "patient_id", "old_label", F.col("label").alias("new_label"))


def _feature_rows(dx_events_stream: DataFrame, medication_stream: DataFrame, lab_stream: DataFrame) -> DataFrame:
    dx = dx_events_stream.where(F.col("patient_id").isNotNull() & F.col("code").isNotNull()).select(
        "patient_id", F.lit("diagnosis").alias("domain"), F.col("code").alias("feature"), F.lit(None).cast("double").alias("x")
    )
    meds = events.medication_events(medication_stream)
    med = meds.where(F.col("patient_id").isNotNull() & F.col("medicine").isNotNull()).select(
        "patient_id", F.lit("medication").alias("domain"), F.col("medicine").alias("feature"), F.lit(None).cast("double").alias("x")
    )
    labs = events.lab_events(lab_stream)
    lab = labs.where(
        F.col("patient_id").isNotNull() & F.col("result_name").isNotNull() & ~F.isnan("value")
    ).select("patient_id", F.lit("lab").alias("domain"), F.col("result_name").alias("feature"), F.col("value").alias("x"))
    return dx.unionByName(med).unionByName(lab)


def start_feature_refresh(
    dx_events_stream: DataFrame,
    medication_stream: DataFrame,
    lab_stream: DataFrame,
    table: VersionedTable,
    checkpoints: str,
    trigger: dict = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Keep the feature table current: counts for diagnoses and medicines, the
    mean of non-NaN values for labs, upserted by (patient, domain, feature)."""
    rows = _feature_rows(dx_events_stream, medication_stream, lab_stream)
    agg = rows.groupBy("patient_id", "domain", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("total")
    )
    values = agg.select(
        "patient_id",
        "domain",
        "feature",
        F.when(F.col("domain") == "lab", F.col("total") / F.col("n")).otherwise(F.col("n").cast("double")).alias("value"),
    )
    query = (
        values.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoints}/feature_refresh")
        .queryName("feature_refresh")
        .foreachBatch(_upsert_batches(table, ["patient_id", "domain", "feature"], None))
        .trigger(**trigger)
        .start()
    )
    return [query]




UNDIAGNOSED_SCHEMA = StructType(
    [
        StructField("patient_id", StringType()),
        StructField("days", LongType()),
        StructField("first_day", DateType()),
        StructField("last_day", DateType()),
    ]
)


def start_undiagnosed_refresh(
    dx_events_stream: DataFrame,
    lab_stream: DataFrame,
    table: VersionedTable,
    checkpoints: str,
    trigger: dict = DEFAULT_TRIGGER,
    criteria: Criteria = DIABETES_CRITERIA,
    prefix: str = "250.",
) -> list[StreamingQuery]:
    """Keep the list of patients with abnormal labs on two or more UTC days and no
    diagnosis code that starts with ``prefix``.

    The state holds each patient's days, so repeated and late rows change
    nothing. A batch replaces the rows of the patients it brings news of and
    takes out those who have been diagnosed.
    """
    labs = filters.filter_abnormal_labs(events.lab_events(lab_stream), criteria).where("patient_id is not null and ts is not null")
    coded = filters.filter_code_prefix(dx_events_stream, prefix).where("patient_id is not null")
    news = labs.select("patient_id", utc_date("ts").alias("day"), F.lit(False).alias("diagnosed")).unionByName(
        coded.select("patient_id", F.lit(None).cast("date").alias("day"), F.lit(True).alias("diagnosed"))
    )
    known = news.groupBy("patient_id").agg(F.collect_set("day").alias("all_days"), F.bool_or("diagnosed").alias("diagnosed"))
    found = known.select(
        "patient_id", F.size("all_days").cast("long").alias("days"),
        F.array_min("all_days").alias("first_day"), F.array_max("all_days").alias("last_day"), "diagnosed",
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Patients who don't belong on the list replace their row with one that has no days.
        listed = batch.withColumn("days", F.when(~F.col("diagnosed") & (F.col("days") >= 2), F.col("days")))
        replace = replace_by_key(["patient_id"])
        table.merge(listed, lambda current, new: replace(current, new).where("days is not null"), version=batch_id + 1)

    query = (
        found.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoints}/undiagnosed_refresh")
        .queryName("undiagnosed_refresh")
        .foreachBatch(apply)
        .trigger(**trigger)
        .start()
    )
    return [query]
