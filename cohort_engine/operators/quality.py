"""Ingest checks over the raw feeds and late-arrival counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_engine.functions import parse_instant, parse_number, utc_month

SECONDS_PER_DAY = 86_400.0
LATE_AFTER_SECONDS = 7 * 86_400


def _count_if(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def _stacked(counted: DataFrame, table: str, problems: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{name}', `{name}`" for name in problems)
    return counted.selectExpr(f"stack({len(problems)}, {pairs}) as (problem, rows)").select(
        F.lit(table).alias("table_name"),
        "problem",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def table_problems(
    df: DataFrame,
    table: str,
    row_checks: dict[str, Column],
    repeated_keys: dict[str, str] | None = None,
) -> DataFrame:
    """``(table_name, problem, rows)`` for one table from a single grouping.

    The table is grouped once by all its columns (repeats collapse on the map
    side); rows in a group are identical, so each row check is counted as the
    sum of the group sizes it holds for, ``exact_repeat`` is rows minus
    groups, and each entry of ``repeated_keys`` (problem -> key column) is rows
    minus distinct keys.
    """
    repeated_keys = repeated_keys or {}
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = grouped.agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_groups"),
        *[F.sum(F.when(check, F.col("_n")).otherwise(F.lit(0))).alias(name) for name, check in row_checks.items()],
        *[F.count_distinct(key).alias(f"_keys_{name}") for name, key in repeated_keys.items()],
    )
    derived = totals.select(
        *row_checks,
        (F.col("_rows") - F.col("_groups")).alias("exact_repeat"),
        *[(F.col("_rows") - F.col(f"_keys_{name}")).alias(name) for name in repeated_keys],
    )
    return _stacked(derived, table, [*row_checks, "exact_repeat", *repeated_keys])


def raw_feed_validation(feeds) -> DataFrame:
    """Rows failing each ingest check, per raw table and problem, zeros included."""
    enc, dx, lab, med = feeds.encounters, feeds.encounter_dx, feeds.lab_results, feeds.medication_orders
    orphans = dx.join(enc.select("encounter_id").distinct(), "encounter_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan")
    )
    parts = [
        table_problems(
            enc,
            "encounters",
            {
                "null_member": F.col("member_id").isNull(),
                "bad_time": parse_instant("encounter_datetime").isNull(),
            },
            {"repeated_id": "encounter_id"},
        ),
        table_problems(dx, "encounter_dx", {"null_code": F.col("code_id").isNull()}),
        _stacked(orphans, "encounter_dx", ["orphan"]),
        table_problems(
            lab,
            "lab_results",
            {
                "null_member": F.col("member_id").isNull(),
                "bad_time": parse_instant("date_resulted").isNull(),
                "null_name": F.col("result_name").isNull(),
                "bad_value": parse_number("numeric_result").isNull(),
            },
        ),
        table_problems(
            med,
            "medication_orders",
            {
                "null_member": F.col("member_id").isNull(),
                "bad_time": parse_instant("order_date").isNull(),
                "null_name": F.col("drug_name").isNull(),
            },
        ),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _late_rows(df: DataFrame, table: str, time_col: str) -> DataFrame:
    ts = parse_instant(time_col)
    delay = (F.unix_micros("loaded_at") - F.unix_micros(ts)) / F.lit(1_000_000.0)
    return (
        df.select(F.lit(table).alias("table_name"), ts.alias("ts"), delay.alias("delay"))
        .where(F.col("ts").isNotNull() & (F.col("delay") > LATE_AFTER_SECONDS))
    )


def late_arrivals(lab_results: DataFrame, medication_orders: DataFrame) -> DataFrame:
    """Rows loaded more than seven days after their event time, per table and UTC month."""
    late = _late_rows(lab_results, "lab_results", "date_resulted").unionByName(
        _late_rows(medication_orders, "medication_orders", "order_date")
    )
    return late.groupBy("table_name", utc_month("ts").alias("event_month")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        (F.max("delay") / F.lit(SECONDS_PER_DAY)).alias("max_delay_days"),
    )
