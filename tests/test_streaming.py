"""Streaming jobs: restarts from saved progress, late partners, label changes."""

import datetime as dt

from pyspark.sql import functions as F

from cohort_engine.operators import events
from cohort_engine.operators.upsert import VersionedTable
from cohort_engine.sources.feeds import ENCOUNTER_DX, ENCOUNTERS, LAB_RESULTS, MEDICATION_ORDERS, read_table
from cohort_engine.streaming import jobs
from cohort_engine.streaming.sources import stream_files
from tests.compare import rows

T0 = dt.datetime(2012, 1, 1)


def _write(df, folder):
    df.coalesce(1).write.mode("append").parquet(str(folder))


def test_lab_stream_restart(spark, odd_dir, tmp_path):
    labs = read_table(spark, odd_dir, "lab_results")
    parts = labs.randomSplit([1.0, 1.0, 1.0], seed=3)
    source = tmp_path / "in"
    for p in parts[:2]:
        _write(p, source)

    def run():
        qs = jobs.start_lab_events(
            stream_files(spark, str(source), LAB_RESULTS, max_files_per_trigger=1),
            str(tmp_path / "sink"), str(tmp_path / "quarantine"), str(tmp_path / "ck"),
        )
        jobs.await_all(qs)

    run()
    _write(parts[2], source)
    run()
    run()
    sink = jobs.read_sink(spark, str(tmp_path / "sink"), events.lab_events(labs).schema)
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(sink.collect()) == rows(events.lab_events(labs).collect())
    assert sink.count() + quarantine.count() == labs.count()


def test_diagnosis_join_waits_for_late_encounters(spark, tmp_path):
    dx_in, enc_in = tmp_path / "dx", tmp_path / "enc"
    _write(spark.createDataFrame([(1, "250.00"), (2, "401.9"), (3, "V77.1")], ENCOUNTER_DX), dx_in)
    _write(spark.createDataFrame([(1, "000000001", "2012-01-01T10:00:00Z", T0)], ENCOUNTERS), enc_in)

    def run():
        jobs.await_all(jobs.start_diagnosis_events(
            stream_files(spark, str(dx_in), ENCOUNTER_DX), stream_files(spark, str(enc_in), ENCOUNTERS),
            str(tmp_path / "sink"), str(tmp_path / "ck"),
        ))

    run()
    # The encounter of code 2 arrives after its code; encounter 3 never does.
    _write(spark.createDataFrame([(2, "000000002", "2012-01-02", T0)], ENCOUNTERS), enc_in)
    run()
    got = jobs.read_sink(spark, str(tmp_path / "sink"), jobs.DIAGNOSIS_EVENTS_SCHEMA)
    assert sorted((r.patient_id, r.code) for r in got.collect()) == [("000000001", "250.00"), ("000000002", "401.9")]


def test_label_refresh_updates_in_place_and_audits(spark, tmp_path):
    dx_sink, med_in, lab_in = tmp_path / "dx", tmp_path / "med", tmp_path / "lab"
    _write(spark.createDataFrame([], jobs.DIAGNOSIS_EVENTS_SCHEMA), dx_sink)
    _write(spark.createDataFrame([], MEDICATION_ORDERS), med_in)
    _write(spark.createDataFrame([("000000001", "2012-01-01", "Glucose", "90", T0)], LAB_RESULTS), lab_in)
    table = VersionedTable(spark, str(tmp_path / "labels"), jobs.LABELS_SCHEMA)

    def run():
        jobs.await_all(jobs.start_phenotype_refresh(
            stream_files(spark, str(dx_sink), jobs.DIAGNOSIS_EVENTS_SCHEMA),
            stream_files(spark, str(med_in), MEDICATION_ORDERS),
            stream_files(spark, str(lab_in), LAB_RESULTS),
            table, str(tmp_path / "ck"), audit=str(tmp_path / "audit"),
        ))

    run()
    assert [tuple(r) for r in table.current().collect()] == [("000000001", 2)]
    # A high HbA1c arrives: the control becomes an other.
    _write(spark.createDataFrame([("000000001", "2012-02-01", "HbA1c", "7.5", T0)], LAB_RESULTS), lab_in)
    run()
    assert [tuple(r) for r in table.current().collect()] == [("000000001", 3)]
    run()
    assert table.current().count() == 1
    changes = jobs.read_label_changes(spark, str(tmp_path / "audit")).orderBy("batch_id").collect()
    assert [(r.patient_id, r.old_label, r.new_label) for r in changes] == [("000000001", None, 2), ("000000001", 2, 3)]


def test_lab_arrivals_by_day(spark, odd_dir, tmp_path):
    labs = read_table(spark, odd_dir, "lab_results")
    source = tmp_path / "in"
    for p in labs.randomSplit([1.0, 1.0], seed=9):
        _write(p, source)
    jobs.await_all(jobs.start_lab_arrivals_by_day(
        stream_files(spark, str(source), LAB_RESULTS, max_files_per_trigger=1), str(tmp_path / "t"), str(tmp_path / "ck")
    ))
    got = jobs.read_lab_arrivals_by_day(spark, str(tmp_path / "t"))
    ev = events.lab_events(labs).where(F.col("ts").isNotNull())
    want = ev.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("patient_id").alias("patients")
    )
    assert rows(got.select("day", "events", "patients").collect()) == rows(want.collect())


def test_medication_stream_and_feature_refresh_restart(spark, odd_dir, tmp_path):
    """Medication events and the feature refresh, fed in pieces with restarts,
    end equal to the batch jobs over the whole tables."""
    from cohort_engine.operators import features
    from cohort_engine.plans.extract import Extract

    ex = Extract(spark, odd_dir)
    meds = read_table(spark, odd_dir, "medication_orders")
    labs = read_table(spark, odd_dir, "lab_results")
    med_in, lab_in, dx_sink = tmp_path / "med", tmp_path / "lab", tmp_path / "dx"
    _write(ex.diagnoses, dx_sink)
    med_parts, lab_parts = meds.randomSplit([1.0, 1.0], seed=1), labs.randomSplit([1.0, 1.0], seed=2)
    table = VersionedTable(spark, str(tmp_path / "features"), jobs.FEATURES_SCHEMA)

    def run():
        jobs.await_all(jobs.start_medication_events(
            stream_files(spark, str(med_in), MEDICATION_ORDERS), str(tmp_path / "med_sink"), str(tmp_path / "ck_med")
        ))
        jobs.await_all(jobs.start_feature_refresh(
            stream_files(spark, str(dx_sink), jobs.DIAGNOSIS_EVENTS_SCHEMA),
            stream_files(spark, str(med_in), MEDICATION_ORDERS),
            stream_files(spark, str(lab_in), LAB_RESULTS),
            table, str(tmp_path / "ck_features"),
        ))

    _write(med_parts[0], med_in)
    _write(lab_parts[0], lab_in)
    run()
    _write(med_parts[1], med_in)
    _write(lab_parts[1], lab_in)
    run()
    run()
    med_sink = jobs.read_sink(spark, str(tmp_path / "med_sink"), events.medication_events(meds).schema)
    assert rows(med_sink.collect()) == rows(events.medication_events(meds).collect())
    got = table.current().select("patient_id", "feature", "value")
    want = features.feature_tuples(ex.dx_features, ex.lab_features, ex.med_features)
    assert rows(got.collect()) == rows(want.collect())


def test_unchanged_labels_write_no_snapshot(spark, tmp_path):
    dx_sink, med_in, lab_in = tmp_path / "dx", tmp_path / "med", tmp_path / "lab"
    _write(spark.createDataFrame([], jobs.DIAGNOSIS_EVENTS_SCHEMA), dx_sink)
    _write(spark.createDataFrame([], MEDICATION_ORDERS), med_in)
    _write(spark.createDataFrame([("000000001", "2012-01-01", "Glucose", "90", T0)], LAB_RESULTS), lab_in)
    table = VersionedTable(spark, str(tmp_path / "labels"), jobs.LABELS_SCHEMA)

    def run():
        jobs.await_all(jobs.start_phenotype_refresh(
            stream_files(spark, str(dx_sink), jobs.DIAGNOSIS_EVENTS_SCHEMA),
            stream_files(spark, str(med_in), MEDICATION_ORDERS),
            stream_files(spark, str(lab_in), LAB_RESULTS),
            table, str(tmp_path / "ck"),
        ))

    run()
    # Another normal glucose: the patient stays a control.
    _write(spark.createDataFrame([("000000001", "2012-02-01", "Glucose", "95", T0)], LAB_RESULTS), lab_in)
    run()
    assert len(table.versions()) == 1
    assert [tuple(r) for r in table.current().collect()] == [("000000001", 2)]


def test_label_changes_job_ends_at_batch_labels(spark, odd_dir):
    from cohort_engine.plans import labelling, streams

    changes = streams.label_changes(spark, odd_dir).collect()
    latest = {}
    for r in sorted(changes, key=lambda r: r.batch_id):
        assert r.old_label == latest.get(r.patient_id)
        latest[r.patient_id] = r.new_label
    assert latest == {r.patient_id: r.label for r in labelling.phenotype_labels(spark, odd_dir).collect()}
