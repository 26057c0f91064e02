"""Rule-based phenotyping: per-patient facts, case paths, controls and labels.

All per-patient facts come from one aggregation: the event tables are
projected to narrow rows of boolean indicators (and candidate first-order
times), unioned, and grouped once by ``patient_id``. Partial aggregation
collapses a very active patient's rows on the map side, so the single shuffle
carries at most one row per patient and input partition.

The rule (type 2 diabetes preset), per patient:

* case (1):    t2_dx and not t1_dx and (not t1_med or not t2_med or first_t2 < first_t1)
* control (2): glucose and not abnormal and not dm_dx
* other (3):   everyone else seen in any event table
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_engine.criteria import DIABETES_CRITERIA, Criteria
from cohort_engine.functions import utc_date

FLAGS = ["t1_dx", "t2_dx", "t1_med", "t2_med", "glucose", "abnormal", "dm_dx"]
SOURCES = ["in_dx", "in_med", "in_lab"]
CASE, CONTROL, OTHER = 1, 2, 3
GLUCOSE_WORD = "glucose"


def _null_ts() -> Column:
    return F.lit(None).cast("timestamp")


def _indicator_row(patient: Column, values: dict[str, Column], t1_ts: Column, t2_ts: Column) -> list[Column]:
    cols = [patient.alias("patient_id"), F.col("ts")]
    for name in SOURCES + FLAGS:
        cols.append(values.get(name, F.lit(False)).alias(name))
    cols += [t1_ts.alias("t1_ts"), t2_ts.alias("t2_ts")]
    return cols


def event_indicators(
    diagnoses: DataFrame | None = None,
    medications: DataFrame | None = None,
    labs: DataFrame | None = None,
    criteria: Criteria = DIABETES_CRITERIA,
) -> DataFrame:
    """One narrow row of rule indicators per event, over the given tables."""
    parts = []
    pid = F.col("patient_id")
    if diagnoses is not None:
        code = F.col("code")
        parts.append(
            diagnoses.where(pid.isNotNull()).select(
                *_indicator_row(
                    pid,
                    {
                        "in_dx": F.lit(True),
                        "t1_dx": criteria.matches("T1DM_DX", code),
                        "t2_dx": criteria.matches("T2DM_DX", code),
                        "dm_dx": criteria.matches("DM_RELATED_DX", code),
                    },
                    _null_ts(),
                    _null_ts(),
                )
            )
        )
    if medications is not None:
        med = F.col("medicine")
        t1 = criteria.matches("T1DM_MED", med)
        t2 = criteria.matches("T2DM_MED", med)
        parts.append(
            medications.where(pid.isNotNull()).select(
                *_indicator_row(
                    pid,
                    {"in_med": F.lit(True), "t1_med": t1, "t2_med": t2},
                    F.when(t1, F.col("ts")),
                    F.when(t2, F.col("ts")),
                )
            )
        )
    if labs is not None:
        name, value = F.col("result_name"), F.col("value")
        parts.append(
            labs.where(pid.isNotNull()).select(
                *_indicator_row(
                    pid,
                    {
                        "in_lab": F.lit(True),
                        "glucose": F.coalesce(name.contains(GLUCOSE_WORD), F.lit(False)),
                        "abnormal": criteria.abnormal(name, value),
                    },
                    _null_ts(),
                    _null_ts(),
                )
            )
        )
    if not parts:
        raise ValueError("at least one event table is needed")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def patient_facts(
    diagnoses: DataFrame | None = None,
    medications: DataFrame | None = None,
    labs: DataFrame | None = None,
    criteria: Criteria = DIABETES_CRITERIA,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Every fact the rule needs, one row per non-null patient of the given tables.

    Columns: ``patient_id``, ``in_dx``, ``in_med``, ``in_lab``, the seven
    flags (false, never null, without supporting events), ``first_t1`` and
    ``first_t2`` (earliest non-null order time in each drug set), and
    ``case_path`` (1, 2 or 3 for the case path that applies, else null).
    ``extra`` adds aggregates over the :func:`event_indicators` of a patient.
    """
    ind = event_indicators(diagnoses, medications, labs, criteria)
    facts = ind.groupBy("patient_id").agg(
        *[F.bool_or(c).alias(c) for c in SOURCES + FLAGS],
        F.min("t1_ts").alias("first_t1"),
        F.min("t2_ts").alias("first_t2"),
        *extra,
    )
    return facts.withColumn("case_path", case_path_expr()).withColumn("label", label_expr())


def case_candidate_expr() -> Column:
    return F.col("t2_dx") & ~F.col("t1_dx")


def t2_first_expr() -> Column:
    """First type 2 order strictly before the first type 1 order; false on a null time."""
    return F.coalesce(F.col("first_t2") < F.col("first_t1"), F.lit(False))


def case_path_expr() -> Column:
    cand = case_candidate_expr()
    t1, t2 = F.col("t1_med"), F.col("t2_med")
    return (
        F.when(cand & ~t1, F.lit(1))
        .when(cand & t1 & ~t2, F.lit(2))
        .when(cand & t1 & t2 & t2_first_expr(), F.lit(3))
    )


def control_expr() -> Column:
    return F.col("glucose") & ~F.col("abnormal") & ~F.col("dm_dx")


def label_expr() -> Column:
    return (
        F.when(F.col("case_path").isNotNull(), F.lit(CASE))
        .when(control_expr(), F.lit(CONTROL))
        .otherwise(F.lit(OTHER))
    )


def patient_flags(facts: DataFrame) -> DataFrame:
    return facts.select("patient_id", *FLAGS)


def patient_universe(facts: DataFrame) -> DataFrame:
    return facts.select("patient_id", *SOURCES)


def case_candidates(diagnoses: DataFrame, criteria: Criteria = DIABETES_CRITERIA) -> DataFrame:
    """Patients with a type 2 and no type 1 diagnosis; drugs and labs play no part."""
    return patient_facts(diagnoses=diagnoses, criteria=criteria).where(case_candidate_expr()).select("patient_id")


def case_path_patients(facts: DataFrame, path: int) -> DataFrame:
    """Patients that the given case path (1, 2 or 3) makes cases."""
    return facts.where(F.col("case_path") == path).select("patient_id")


def control_patients(facts: DataFrame) -> DataFrame:
    """A glucose test, no abnormal lab and no diabetes-related diagnosis."""
    return facts.where(control_expr()).select("patient_id")


def phenotype_labels(facts: DataFrame) -> DataFrame:
    """Exactly one label per patient: 1 case, 2 control, 3 other."""
    return facts.select("patient_id", F.col("label").cast("int").alias("label"))


def first_order_time(medications: DataFrame, criteria: Criteria = DIABETES_CRITERIA) -> DataFrame:
    """Each patient's earliest type 1 and type 2 drug orders (null when none)."""
    med = F.col("medicine")
    t1 = criteria.matches("T1DM_MED", med)
    t2 = criteria.matches("T2DM_MED", med)
    return (
        medications.where(F.col("patient_id").isNotNull() & (t1 | t2))
        .groupBy("patient_id")
        .agg(
            F.min(F.when(t1, F.col("ts"))).alias("first_t1"),
            F.min(F.when(t2, F.col("ts"))).alias("first_t2"),
        )
    )


def precedence(first_orders: DataFrame) -> DataFrame:
    """Rows whose first type 2 order is strictly before the first type 1 order."""
    return first_orders.where(F.col("first_t2") < F.col("first_t1"))


def precedence_join(
    earlier: DataFrame, later: DataFrame, key: str = "patient_id",
    earlier_ts: str = "first_t2", later_ts: str = "first_t1",
) -> DataFrame:
    """Equi-join on ``key`` keeping pairs whose ``earlier_ts`` is strictly before ``later_ts``.

    For two per-key tables (one row per key each); a general building block
    for "A happened before B" cohort rules.
    """
    return earlier.join(later, key, "inner").where(F.col(earlier_ts) < F.col(later_ts))


def cohort_members(labels: DataFrame, k: int = CASE) -> DataFrame:
    return labels.where(F.col("label") == k).select("patient_id")


def cohort_sizes(labels: DataFrame) -> DataFrame:
    """Exactly three rows ``(label, patients)``, zeros included, from one aggregate."""
    counts = labels.agg(
        *[F.count_if(F.col("label") == k).alias(f"n{k}") for k in (CASE, CONTROL, OTHER)]
    )
    return counts.selectExpr(
        "stack(3, 1, n1, 2, n2, 3, n3) as (label, patients)"
    ).select(F.col("label").cast("int"), F.col("patients").cast("bigint"))


def case_path_counts(facts: DataFrame) -> DataFrame:
    """Exactly three rows ``(path, patients)``, zeros included."""
    counts = facts.agg(*[F.count_if(F.col("case_path") == k).alias(f"n{k}") for k in (1, 2, 3)])
    return counts.selectExpr(
        "stack(3, 1, n1, 2, n2, 3, n3) as (path, patients)"
    ).select(F.col("path").cast("int"), F.col("patients").cast("bigint"))


def treatment_onset(
    cases: DataFrame, diagnoses: DataFrame, medications: DataFrame, criteria: Criteria = DIABETES_CRITERIA
) -> DataFrame:
    """First diagnosis, first type 2 diagnosis and first type 2 drug order of each
    of ``cases`` (``patient_id``), and the UTC calendar days between them."""
    first = diagnoses.groupBy("patient_id").agg(
        F.min("ts").alias("first_dx"), F.min(F.when(criteria.matches("T2DM_DX", F.col("code")), F.col("ts"))).alias("first_t2_dx")
    )
    orders = first_order_time(medications, criteria).select("patient_id", F.col("first_t2").alias("first_t2_med"))
    days = lambda start: F.date_diff(utc_date("first_t2_med"), utc_date(start))
    return (
        cases.select("patient_id")
        .join(first, "patient_id", "left")
        .join(orders, "patient_id", "left")
        .select("patient_id", "first_dx", "first_t2_dx", "first_t2_med", days("first_dx").alias("days"), days("first_t2_dx").alias("t2_days"))
    )
