"""How cases were treated: the order in which drugs were started, and lab values around each start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_engine.criteria import DIABETES_CRITERIA, Criteria
from cohort_engine.operators.cohorts import join_sliced

HBA1C_NAMES = ("hba1c", "hemoglobin a1c")
DAY = 24 * 3600 * 1_000_000


def treatment_starts(cases: DataFrame, medications: DataFrame, criteria: Criteria = DIABETES_CRITERIA) -> DataFrame:
    """The first order of each type 2 drug of each case: ``(patient_id, medicine, start)``.

    Orders without a time don't count. Orders are reduced to one row per patient
    and drug before the cases are joined.
    """
    orders = medications.where(criteria.matches("T2DM_MED", F.col("medicine"))).where("patient_id is not null and ts is not null")
    starts = orders.groupBy("patient_id", "medicine").agg(F.min("ts").alias("start"))
    return starts.join(cases.select("patient_id"), "patient_id", "left_semi")


def treatment_pathways(cases: DataFrame, starts: DataFrame, n_cases: int) -> DataFrame:
    """The orders in which drugs were started, with the cases that followed each: ``(path, patients, share)``.

    A path names the drugs by their start, joined by ``>``; drugs started at one
    instant are one step, in the order of their names and joined by ``+``. Cases
    without a drug have the path ``none``. A list never holds more than the
    criteria's drugs.
    """
    steps = starts.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("start", "medicine"))).alias("steps"))

    def written(step: Column, at: Column) -> Column:
        together = F.get("steps", at - 1)["start"] == step["start"]
        return F.concat(F.when(at == 0, "").when(together, " + ").otherwise(" > "), step["medicine"])

    paths = steps.select("patient_id", F.array_join(F.transform("steps", written), "").alias("path"))
    counted = cases.select("patient_id").join(paths, "patient_id", "left").groupBy(F.coalesce("path", F.lit("none")).alias("path"))
    return counted.agg(F.count(F.lit(1)).alias("patients")).withColumn("share", F.col("patients") / F.lit(float(n_cases)))


def treatment_response(starts: DataFrame, labs: DataFrame) -> DataFrame:
    """HbA1c before and after cases started each drug.

    ``before`` is the latest value in the 180 days up to the start, ``after`` the
    earliest from 90 to 365 days after it; of several values at one instant the
    lowest counts. Per medicine: ``starters``, the ``measured`` ones with both
    values, ``mean_before`` and ``mean_after`` over those, and how many
    ``improved``, that is, had a lower value after. ``starts`` should be a
    written table, as it is read twice.
    """
    usable = labs.where(F.col("result_name").isin(*HBA1C_NAMES)).where("patient_id is not null and ts is not null and not isnan(value)")
    tests = usable.groupBy("patient_id", "ts").agg(F.min("value").alias("value"))
    since = F.unix_micros("ts") - F.unix_micros("start")
    test = F.struct("ts", "value")
    around = join_sliced(tests, starts, "inner").groupBy("patient_id", "medicine").agg(
        F.max(F.when(since.between(-180 * DAY, 0), test))["value"].alias("before"),
        F.min(F.when(since.between(90 * DAY, 365 * DAY), test))["value"].alias("after"),
    )
    measured = around.where("before is not null and after is not null").groupBy("medicine").agg(
        F.count(F.lit(1)).alias("measured"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
        F.count_if(F.col("after") < F.col("before")).alias("improved"),
    )
    starters = starts.groupBy("medicine").agg(F.count(F.lit(1)).alias("starters"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return starters.join(measured, "medicine", "left").select(
        "medicine", "starters", none("measured"), "mean_before", "mean_after", none("improved")
    )
