"""Scalar column functions on hand-made values, odd ones included."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cohort_engine.functions import (
    epoch_seconds,
    normalize_name,
    parse_feed_date,
    parse_instant,
    parse_number,
    strip_space,
    utc_date,
    value_problem,
)


def _one(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_normalize_name(spark):
    raw = ["  Glucose\t", " HbA1c ", "Glucose, Serum", "METFORMIN 500 mg\r\n", None, "a  b", ""]
    assert _one(spark, raw, normalize_name) == [
        "glucose", "hba1c", "glucose, serum", "metformin 500 mg", None, "a  b", ""
    ]
    # Normalizing twice changes nothing.
    once = _one(spark, raw, normalize_name)
    assert _one(spark, once, normalize_name) == once


def test_parse_number(spark):
    raw = ["1,234.5", " 7 ", "245,000", "110.0", "<5", ">500", "pending", "", "   ", None, "NaN", "nan", "-3e2", "15e-1", "1.", ".5"]
    got = _one(spark, raw, parse_number)
    assert got[:4] == [1234.5, 7.0, 245000.0, 110.0]
    assert got[4:10] == [None] * 6
    assert math.isnan(got[10]) and math.isnan(got[11])
    assert got[12:14] == [-300.0, 1.5]
    assert got[14:] == [None, None]


def test_value_problem(spark):
    raw = [None, "", "  ", "<5", " >500", "pending", "12"]
    assert _one(spark, raw, value_problem) == [
        "null_value", "empty_value", "empty_value", "bound", "bound", "not_numeric", None
    ]


def test_parse_instant(spark):
    raw = [
        "2012-03-04T23:06:07-05",
        "2012-03-04T23:06:07Z",
        "2012-03-04T23:06:07-05:00",
        "2012-03-04T23:06:07-0500",
        "2012-03-04 23:06:07",
        "2012-03-04",
        "2012-03-04T23:06:07.250+01",
        "unknown",
        "0000-00-00T00:00:00",
        "13/45/2012",
        "2012-02-30T00:00:00Z",
        " ",
        "",
        None,
    ]
    got = _one(spark, raw, parse_instant)
    # Collected timestamps are naive datetimes in the (UTC) session zone.
    assert got[0] == dt.datetime(2012, 3, 5, 4, 6, 7)
    assert got[1] == dt.datetime(2012, 3, 4, 23, 6, 7)
    assert got[2] == got[3] == got[0]
    assert got[4] == dt.datetime(2012, 3, 4, 23, 6, 7)
    assert got[5] == dt.datetime(2012, 3, 4)
    assert got[6] == dt.datetime(2012, 3, 4, 22, 6, 7, 250000)
    assert got[7:] == [None] * 7


def test_parse_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2012-03-04 23:06:07",)], "x string")
        micros = df.select(F.unix_micros(parse_instant("x"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2012, 3, 4, 23, 6, 7, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_parse_feed_date(spark):
    raw = ["2012-03-04T23:06:07-05", "2012-03-04T23:06:07Z", "2012-03-04T23:06:07-0500",
           "2012-03-04T23:06:07-05:00", "2012-03-04 23:06:07", "2012-03-04", "2012-02-30T00:00:00Z", "junk"]
    got = _one(spark, raw, parse_feed_date)
    assert got[:3] == [dt.date(2012, 3, 4)] * 3
    assert got[3:] == [None] * 5


def test_epoch_and_utc_date(spark):
    df = spark.createDataFrame([("1970-01-02T00:00:01.5Z",), ("2012-03-04T23:06:07-05",), (None,)], "x string")
    out = df.select(epoch_seconds(parse_instant("x")).alias("e"), utc_date(parse_instant("x")).alias("d")).collect()
    assert out[0]["e"] == 86401.5 and out[0]["d"] == dt.date(1970, 1, 2)
    assert out[1]["d"] == dt.date(2012, 3, 5)
    assert out[2]["e"] is None and out[2]["d"] is None


def test_names_lose_surrounding_white_space_of_any_kind(spark):
    texts = ["Glucose", " Glucose", "Glucose ", " Glucose \n", "a  b", "é", " é ", "x\n", "7", " ", ""]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    assert [r[0] for r in rows.select(F.lower(strip_space("t"))).collect()] == [*[t.strip().lower() for t in texts], None]


def test_texts_without_surrounding_white_space_are_not_searched(spark):
    plan = spark.createDataFrame([("Glucose",)], "t string").select(strip_space("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" in plan and plan.index("ascii") < plan.index("regexp_replace")
