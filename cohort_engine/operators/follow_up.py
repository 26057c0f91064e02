"""What happened to patients later: time until a diagnosis, and conditions that newly appeared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohort_engine.criteria import DIABETES_CRITERIA, Criteria
from cohort_engine.operators.phenotype import patient_facts

SECOND = 1_000_000
MONTH = 30 * 24 * 3600 * SECOND
YEAR = 365.25 * 24 * 3600 * SECOND


def _between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def time_to_diagnosis(diagnoses: DataFrame, medications: DataFrame, labs: DataFrame, criteria: Criteria = DIABETES_CRITERIA) -> DataFrame:
    """Share of patients still without a type 2 diagnosis, by months of 30 days since their first abnormal lab.

    A Kaplan-Meier estimate: patients whose records end without a diagnosis count
    as at risk up to then. Per month: patients ``at_risk``, those ``diagnosed``
    and those whose records ``ended`` in it, and the ``undiagnosed_share`` after
    it. Patients diagnosed by the time of the lab take no part, nor do those
    whose diagnoses have no time.
    """
    facts = patient_facts(
        diagnoses, medications, labs, criteria,
        extra=[
            F.min(F.when(F.col("abnormal"), F.col("ts"))).alias("start"),
            F.min(F.when(F.col("t2_dx"), F.col("ts"))).alias("diagnosis"),
            F.max("ts").alias("last_ts"),
        ],
    )
    followed = facts.where("start is not null and (not t2_dx or diagnosis > start)")
    month = F.floor(_between("start", F.coalesce("diagnosis", "last_ts")) / F.lit(MONTH)).cast("int")
    ends = followed.groupBy(month.alias("month")).agg(F.count("diagnosis").alias("diagnosed"), F.count_if(F.col("diagnosis").isNull()).alias("ended"))
    # From here on there is one row per month of the longest follow-up.
    in_order = Window.orderBy("month")
    first = F.coalesce(F.lag("month").over(in_order) + 1, F.lit(0))
    months = ends.withColumn("first", first).select(F.explode(F.sequence("first", "month")).alias("at"), "*")
    counted = months.select(
        F.col("at").alias("month"), *[F.when(F.col("at") == F.col("month"), F.col(c)).otherwise(0).alias(c) for c in ("diagnosed", "ended")]
    )
    later = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counted.withColumn("at_risk", F.sum(F.col("diagnosed") + F.col("ended")).over(later))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("diagnosed") / F.col("at_risk")).over(so_far)
    return at_risk.select("month", "at_risk", "diagnosed", "ended", share.alias("undiagnosed_share"))


def new_conditions(pairs: DataFrame, registry: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """How often each diagnosis newly appears in cases and in their matched controls, per year of follow-up.

    Both patients of a complete pair are followed from the case's ``index_ts`` to
    their own last event. Per code: the patients who newly had it (``case_new``,
    ``control_new``), the years until then or until the end of the follow-up
    (``case_years``, ``control_years``) and the ratio of both rates, null where a
    divisor is 0. Patients who had the code before don't count for it.

    Patients without a code are never listed: each code starts from all years of
    follow-up, and what its own patients were not followed for is taken off.
    ``pairs`` and ``registry`` should be written tables.
    """
    sides = F.array(*[F.struct(F.col(side).alias("patient_id"), F.lit(side == "case_id").alias("is_case")) for side in ("case_id", "control_id")])
    members = pairs.where("control_id is not null").select("index_ts", F.inline(sides))
    followed = members.join(registry.select("patient_id", "last_ts"), "patient_id").where("last_ts > index_ts")
    whole = _between("index_ts", "last_ts").cast("decimal(38,0)")
    arms = {"case": F.col("is_case"), "control": ~F.col("is_case")}
    total = followed.agg(*[F.coalesce(F.sum(F.when(of, whole)), F.lit(0)).alias(arm) for arm, of in arms.items()]).first()

    onsets = diagnoses.where("patient_id is not null and code is not null and ts is not null").groupBy("patient_id", "code").agg(F.min("ts").alias("onset"))
    found = onsets.join(followed, "patient_id").withColumn("new", F.col("onset") > F.col("index_ts"))
    missed = F.when(F.col("new"), _between("onset", "last_ts")).otherwise(_between("index_ts", "last_ts")).cast("decimal(38,0)")
    counts = found.groupBy("code").agg(
        *[F.count_if(F.col("new") & of).alias(f"{arm}_new") for arm, of in arms.items()],
        *[F.coalesce(F.sum(F.when(of, missed)), F.lit(0)).alias(f"{arm}_missed") for arm, of in arms.items()],
    ).where("case_new + control_new > 0")
    years = {f"{arm}_years": (F.lit(total[arm]) - F.col(f"{arm}_missed")).cast("double") / F.lit(YEAR) for arm in arms}
    rate = lambda arm: F.try_divide(F.col(f"{arm}_new").cast("double"), F.col(f"{arm}_years"))
    return counts.withColumns(years).select(
        "code", "case_new", "control_new", "case_years", "control_years", F.try_divide(rate("case"), rate("control")).alias("rate_ratio")
    )
