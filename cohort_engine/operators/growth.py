"""Cohorts as they grew while events accumulated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_engine.criteria import DIABETES_CRITERIA, Criteria
from cohort_engine.functions import utc_date
from cohort_engine.operators.phenotype import CASE, CONTROL, FLAGS, OTHER, case_path_expr, event_indicators, label_expr


def _month(c: Column | str) -> Column:
    return F.trunc(utc_date(c), "month")


def cohort_growth(diagnoses: DataFrame, medications: DataFrame, labs: DataFrame, criteria: Criteria = DIABETES_CRITERIA) -> DataFrame:
    """Per UTC month with events and per label, the ``patients`` who had it at the end
    of the month, and how many ``joined`` and were ``gone`` since the month before.

    A flag of the labelling rule, once raised, stays up. So a patient's label can
    only change in the month of the first event behind a flag: at most eight
    months each, which are labelled and turned into moves between cohorts. The
    moves are then summed up month by month. Events without a time don't count.
    """
    dated = event_indicators(diagnoses, medications, labs, criteria).where("ts is not null")
    firsts = dated.groupBy("patient_id").agg(
        F.min("ts").alias("seen"), *[F.min(F.when(F.col(flag), F.col("ts"))).alias(f"at_{flag}") for flag in FLAGS]
    )
    turns = F.array_distinct(F.array_compact(F.array(_month("seen"), *[_month(f"at_{flag}") for flag in FLAGS])))
    known = firsts.select("*", F.explode(turns).alias("month")).withColumns(
        {flag: F.coalesce(_month(f"at_{flag}") <= F.col("month"), F.lit(False)) for flag in FLAGS}
        | {"first_t1": F.col("at_t1_med"), "first_t2": F.col("at_t2_med")}
    )
    labelled = known.withColumn("case_path", case_path_expr()).select("patient_id", "month", label_expr().alias("label"))
    before = F.lag("label").over(Window.partitionBy("patient_id").orderBy("month"))
    moved = labelled.withColumn("before", before).where("before is null or before != label").groupBy("month", "before", "label").count()
    ends = F.array(
        F.struct("label", F.col("count").alias("joined"), F.lit(0).cast("long").alias("gone")),
        F.struct(F.col("before").alias("label"), F.lit(0).cast("long").alias("joined"), F.col("count").alias("gone")),
    )
    moves = moved.select("month", F.inline(ends)).groupBy("month", "label").agg(F.sum("joined").alias("joined"), F.sum("gone").alias("gone"))
    months = dated.select(_month("ts").alias("month")).distinct()
    rows = months.select("month", F.explode(F.array(*map(F.lit, (CASE, CONTROL, OTHER)))).alias("label")).join(moves, ["month", "label"], "left")
    rows = rows.select("month", F.col("label").cast("int").alias("label"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("joined", "gone")])
    # One short list of months per label.
    so_far = Window.partitionBy("label").orderBy("month")
    return rows.select("month", "label", F.sum(F.col("joined") - F.col("gone")).over(so_far).alias("patients"), "joined", "gone")
