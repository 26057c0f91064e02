"""Results written out by hand for rules that are easy to get subtly wrong."""

from datetime import datetime

from pyspark.sql import functions as F

from cohort_engine.functions.times import parse_feed_date, parse_instant
from cohort_engine.operators import features, phenotype
from cohort_engine.storage import WORKSPACE_CONF, workspace_root


def _first(spark, text, rule):
    return spark.createDataFrame([(text,)], "t string").select(F.date_format(rule("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("x")).first().x


def test_times_end_where_the_text_ends(spark):
    assert _first(spark, "2012-03-04T23:06:07Z", parse_instant) == "2012-03-04 23:06:07.000000"
    assert _first(spark, "2012-03-04T23:06:07Z\n", parse_instant) is None
    assert _first(spark, "2012-03-04T23:06:07Z\n", parse_feed_date) is None


def test_long_fractions_are_cut_to_microseconds(spark):
    assert _first(spark, "2012-03-04T23:06:07.123456789012Z", parse_instant) == "2012-03-04 23:06:07.123456"


def test_a_misspelt_drug_entry_matches_no_order(spark):
    at = datetime(2012, 1, 1)
    orders = spark.createDataFrame([("p1", at, "glucatrol"), ("p2", at, "glipizide")], "patient_id string, ts timestamp, medicine string")
    assert [r.patient_id for r in phenotype.first_order_time(orders).collect()] == ["p2"]


def test_treatment_onset_counts_calendar_days(spark):
    cases = spark.createDataFrame([("p1",), ("p2",)], "patient_id string")
    diagnoses = spark.createDataFrame(
        [("p1", datetime(2012, 3, 4, 23, 30), "401.9"), ("p1", datetime(2012, 3, 6, 1), "250.00"), ("p2", datetime(2012, 1, 1), "250.00")],
        "patient_id string, ts timestamp, code string",
    )
    orders = spark.createDataFrame([("p1", datetime(2012, 3, 5, 0, 10), "metformin")], "patient_id string, ts timestamp, medicine string")
    rows = {r.patient_id: (r.days, r.t2_days) for r in phenotype.treatment_onset(cases, diagnoses, orders).collect()}
    assert rows == {"p1": (1, -1), "p2": (None, None)}


def test_allow_list_lines_split_at_every_kind_of_line_ending(spark):
    lines = spark.createDataFrame(
        [("lab", 1, "A\rb\r\nc\r"), ("lab", 2, ""), ("lab", 3, " d")], "list_name string, line_no int, line string"
    )
    assert sorted(r.entry for r in features.allow_lists(lines).collect()) == ["", " d", "a", "b", "c"]


def test_feature_positions_follow_code_points_without_gaps(spark):
    names = ["b", "a", "Z", "é", "10", "a b", "z"]
    tuples = spark.createDataFrame([("p", n, 1.0) for n in names] + [("q", "a", 2.0)], "patient_id string, feature string, value double")
    rows = features.feature_index(tuples).collect()
    assert {r.feature: r.idx for r in rows} == {"10": 0, "Z": 1, "a": 2, "a b": 3, "b": 4, "z": 5, "é": 6}
    assert {r.size for r in rows} == {7}


def test_the_workspace_stays_where_it_was(spark):
    before = spark.conf.get(WORKSPACE_CONF)
    assert workspace_root(spark) == workspace_root(spark) == before.rstrip("/")
