"""Treatment, follow-up, near misses, released events and the list of undiagnosed
patients, on small made-up events with the expected rows written out."""

from datetime import date, datetime, timedelta

import pytest

from pyspark.sql import functions as F

from cohort_engine.operators import follow_up, near_misses, release, treatment
from cohort_engine.operators.upsert import VersionedTable
from cohort_engine.streaming import jobs

DX = "patient_id string, ts timestamp, code string"
MED = "patient_id string, ts timestamp, medicine string"
LAB = "patient_id string, ts timestamp, result_name string, value double"
EVENTS = "domain string, patient_id string, ts timestamp, name string, value double"
NAN = float("nan")


def day(n: float) -> datetime:
    return datetime(2012, 1, 1) + timedelta(days=n)


def test_pathways_name_drugs_in_order_of_their_start(spark):
    cases = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "patient_id string")
    orders = [
        ("a", day(1), "metformin"), ("a", day(2), "glipizide"), ("a", day(2), "actos"), ("a", day(5), "metformin"), ("a", day(0), "aspirin"),
        ("b", day(9), "metformin"), ("b", None, "actos"), ("c", None, "metformin"), ("control", day(1), "metformin"), (None, day(1), "actos"),
    ]
    starts = treatment.treatment_starts(cases, spark.createDataFrame(orders + orders, MED))
    got = {r.path: (r.patients, r.share) for r in treatment.treatment_pathways(cases, starts, 4).collect()}
    assert got == {"metformin > actos + glipizide": (1, 0.25), "metformin": (1, 0.25), "none": (2, 0.5)}


def test_response_takes_the_nearest_values_inside_both_windows(spark):
    starts = spark.createDataFrame([("a", "metformin", day(200)), ("b", "metformin", day(200)), ("b", "actos", day(900))], "patient_id string, medicine string, start timestamp")
    labs = [
        ("a", day(20), "hba1c", 9.0), ("a", day(19), "hba1c", 1.0), ("a", day(290), "hemoglobin a1c", 7.0), ("a", day(290), "hba1c", 8.0), ("a", day(289), "hba1c", 2.0),
        ("b", day(200), "hba1c", 6.0), ("b", day(150), "hba1c", 5.0), ("b", day(565), "hba1c", 7.0), ("b", day(566), "hba1c", 1.0), ("b", day(300), "hba1c", NAN), ("b", day(300), "glucose", 90.0),
    ]
    got = {r[0]: tuple(r[1:]) for r in treatment.treatment_response(starts, spark.createDataFrame(labs, LAB)).collect()}
    assert got == {"metformin": (2, 2, 7.5, 7.0, 1), "actos": (1, 0, None, None, 0)}


def test_time_to_diagnosis_allows_for_records_that_end(spark):
    abnormal = lambda patient, at: (patient, at, "glucose", 200.0)
    labs = [abnormal(p, day(0)) for p in "abcdef"] + [("b", day(95), "glucose", 80.0), abnormal("g", None)]
    dx = [("a", day(29.9), "250.00"), ("c", day(90), "250.02"), ("d", day(0), "250.00"), ("e", None, "250.00"), ("a", day(400), "1")]
    rows = follow_up.time_to_diagnosis(spark.createDataFrame(dx, DX), spark.createDataFrame([], MED), spark.createDataFrame(labs + labs, LAB))
    # a is diagnosed in month 0, c in month 3; the records of f end at once, those of b in month 3.
    assert [tuple(r) for r in rows.orderBy("month").collect()] == [(0, 4, 1, 1, 0.75), (1, 2, 0, 0, 0.75), (2, 2, 0, 0, 0.75), (3, 2, 1, 1, 0.375)]
    assert follow_up.time_to_diagnosis(*[spark.createDataFrame([], s) for s in (DX, MED, LAB)]).collect() == []


def test_new_conditions_count_years_of_all_who_could_get_them(spark):
    year = 365.25
    pairs = spark.createDataFrame([("a", "x", day(0)), ("b", "y", day(0)), ("c", None, day(0))], "case_id string, control_id string, index_ts timestamp")
    registry = spark.createDataFrame([("a", day(2 * year)), ("b", day(4 * year)), ("x", day(2 * year)), ("y", day(0)), ("c", day(year))], "patient_id string, last_ts timestamp")
    dx = [("a", day(year), "eye"), ("a", day(1.5 * year), "eye"), ("b", day(0), "eye"), ("x", day(year), "eye"), ("b", day(year), "foot"), ("b", None, "skin"), ("c", day(1), "skin")]
    got = {r[0]: tuple(r[1:]) for r in follow_up.new_conditions(pairs, registry, spark.createDataFrame(dx, DX)).collect()}
    assert got == {"eye": (1, 1, 1.0, 1.0, 1.0), "foot": (1, 0, 3.0, 2.0, None)}


def test_near_misses_by_format_part_and_typo(spark):
    events = [
        ("diagnosis", "a", None, "25000", None), ("diagnosis", "a", None, "25000", None), ("diagnosis", None, None, "25000", None), ("diagnosis", "a", None, "250.01", None),
        ("medication", "a", None, "metformin 500 mg", None), ("medication", "a", None, "metformins", None), ("medication", "b", None, "metfromin", None),
        ("medication", "b", None, "metformin", None), ("medication", "b", None, "glucotrol", None), ("medication", "b", None, "etfrmn", None),
        ("medication", "b", None, "x a.b\\E+ 5", None), ("medication", "b", None, None, None), ("lab", "a", None, "glucose, serum", 1.0), ("lab", "a", None, "Glucose-Serum", 1.0),
    ]
    entries = [("T2DM_DX", "250.00"), ("T2DM_MED", "metformin"), ("T2DM_MED", "glucatrol "), ("T2DM_MED", "xl"), ("T2DM_MED", "a.b\\E"), ("ABNORMAL_LAB", "glucose, serum")]
    names = near_misses.name_counts(spark.createDataFrame(events, EVENTS))
    got = {tuple(r) for r in near_misses.criteria_near_misses(names, spark.createDataFrame(entries, "set_name string, entry string")).collect()}
    assert got == {
        ("T2DM_DX", "250.00", "25000", "format", 3, 1), ("T2DM_MED", "metformin", "metformin 500 mg", "part", 1, 1),
        ("T2DM_MED", "metformin", "metformins", "typo", 1, 1), ("T2DM_MED", "metformin", "metfromin", "typo", 1, 1),
        ("T2DM_MED", "a.b\\E", "x a.b\\E+ 5", "part", 1, 1),
        ("T2DM_MED", "glucatrol ", "glucotrol", "typo", 1, 1), ("ABNORMAL_LAB", "glucose, serum", "Glucose-Serum", "format", 1, 1),
    }


def test_released_events_keep_intervals_and_hide_the_rest(spark, tmp_path):
    rows = [("lab", f"p{n}", day(n), "common", float(n)) for n in range(12)] + [("lab", f"p{n}", day(n + 3.5), "rare", 5.0) for n in range(10)] * 2
    rows += [("lab", "p0", None, None, 7.0), ("lab", None, day(1), "common", 1.0)]
    events = spark.createDataFrame(rows, EVENTS)
    table = VersionedTable(spark, str(tmp_path / "keys"), spark.createDataFrame([], release.KEYS_SCHEMA).schema)
    patients = events.selectExpr("patient_id", "null as patient_key", "null as shift_days")
    keys = table.snapshot(table.merge(patients, release.with_new_patients))
    known = {r.patient_id: (r.patient_key, r.shift_days) for r in keys.collect()}
    again = table.snapshot(table.merge(patients, release.with_new_patients))
    assert {r.patient_id: (r.patient_key, r.shift_days) for r in again.collect()} == known
    assert len(known) == len({k for k, _ in known.values()}) == 12 and all(1 <= abs(d) <= 365 for _, d in known.values())

    moved = lambda patient, ts: ts and ts + timedelta(days=known[patient][1])
    expected = [
        (domain, known[p][0], moved(p, ts), "other" if name == "rare" else name, None if name == "rare" else value)
        for domain, p, ts, name, value in rows if p
    ]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in release.deidentified_events(events, keys).collect())


def test_only_doubtful_names_have_their_patients_counted(spark):
    rows = [("lab", f"p{n}", None, "common", 1.0) for n in range(100)] + [("lab", f"p{n % 2}", None, "rare", 1.0) for n in range(100)]
    rows += [("lab", f"p{n}", None, "enough", 1.0) for n in range(3)] + [("diagnosis", "p0", None, "common", None), ("lab", None, None, "nobody", 1.0)]
    events = spark.createDataFrame(rows, EVENTS)
    doubtful = release.doubtful_names(events, 3)
    found = {tuple(r) for r in doubtful.collect()}
    assert ("lab", "common") not in found and ("lab", "rare") in found
    rare = release.rare_names(events, doubtful, 3)
    assert {tuple(r) for r in rare.collect()} == {("lab", "rare", True), ("diagnosis", "common", True)}
    # Events in the order of patient ids would tell something about the ids.
    keys = spark.createDataFrame([(f"p{n}", f"k{n * 37 % 100:02}", 1) for n in range(100)], release.KEYS_SCHEMA)
    released = release.deidentified_events(events, keys, 3, rare).select(F.spark_partition_id(), "patient_key").collect()
    assert len(released) == 204 and released == sorted(released)


@pytest.mark.parametrize("diagnosis_first", [True, False])
def test_undiagnosed_patients_join_and_leave_the_list(spark, tmp_path, diagnosis_first):
    lab = "member_id string, date_resulted string, result_name string, numeric_result string, loaded_at timestamp"
    folders = {name: str(tmp_path / name) for name in ("lab", "dx")}
    table = VersionedTable(spark, str(tmp_path / "list"), jobs.UNDIAGNOSED_SCHEMA)

    def arrive(labs, codes):
        spark.createDataFrame([(p, d, "Glucose", v, None) for p, d, v in labs], lab).write.mode("append").parquet(folders["lab"])
        spark.createDataFrame(codes, DX).write.mode("append").parquet(folders["dx"])
        read = lambda name, schema: spark.readStream.schema(schema).parquet(folders[name])
        jobs.await_all(jobs.start_undiagnosed_refresh(read("dx", DX), read("lab", lab), table, str(tmp_path / "progress")))
        return {r[0]: tuple(r[1:]) for r in table.current().collect()}

    first, second = date(2012, 1, 1), date(2012, 1, 5)
    coded = [("b", None, "250.00")]
    start = [("a", "2012-01-01", "200"), ("a", "2012-01-01", "210"), ("b", "2012-01-01", "200"), ("b", "2012-01-05", "200"), ("c", "2012-01-05", "90")]
    listed = arrive(start, coded if diagnosis_first else [("a", None, "401.9")])
    assert listed == ({} if diagnosis_first else {"b": (2, first, second)})
    assert arrive([("a", "2012-01-05", "200")], [] if diagnosis_first else coded) == {"a": (2, first, second)}
