"""Cohort queries built from semi, anti and equi-joins on ``patient_id``.

Wherever a join only needs to know whether a patient is present, the other
side is reduced to distinct ids first (partial aggregation on the map side),
and wherever rows are only counted, they are pre-aggregated per patient before
the join. Joins that keep whole event rows deal each patient's rows over
several slices, so a very active patient never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.operators.filters import filter_name_contains

# Parts into which a row-level join deals the rows of one patient.
SLICES = 16


def _patients(df: DataFrame) -> DataFrame:
    return df.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()


def join_sliced(rows: DataFrame, patients: DataFrame, how: str, keys: Sequence[str] = ("patient_id",)) -> DataFrame:
    """Join event rows with few rows per patient, or per other ``keys``, each patient's rows in ``SLICES`` parts.

    The slice comes from the row's own values, so a recomputed task deals its
    rows alike; the narrow patient rows are repeated for every slice. Both sides
    are sorted and merged: Spark judges the patient rows by their size before they
    are repeated, and a broadcast would then fill the memory of every task.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*rows.columns), F.lit(SLICES)))
    repeated = patients.withColumn("_slice", F.explode(F.expr(f"sequence(0L, {SLICES - 1}L)")))
    return sliced.join(repeated.hint("merge"), [*keys, "_slice"], how).drop("_slice")


def semi_join_patients(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows whose patient is in ``patients``; each row once."""
    return join_sliced(rows, _patients(patients), "left_semi").select(*rows.columns)


def anti_join_patients(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows whose patient is not in ``patients``."""
    return join_sliced(rows, _patients(patients), "left_anti").select(*rows.columns)


def glucose_tested_patients(labs: DataFrame, word: str = "glucose") -> DataFrame:
    """Distinct patients with a glucose test, with how many such lab rows they have."""
    return (
        filter_name_contains(labs, word)
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("tests"))
    )


def medication_only_patients(medications: DataFrame, diagnoses: DataFrame, labs: DataFrame) -> DataFrame:
    """Patients seen only in medication events, with their order counts."""
    orders = (
        medications.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    seen = _patients(diagnoses).unionByName(_patients(labs))
    return orders.join(_patients(seen), "patient_id", "left_anti")


def labs_without_diagnoses(labs: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Lab events of patients with no diagnosis event at all."""
    return anti_join_patients(labs.where(F.col("patient_id").isNotNull()), diagnoses)


def cohort_lab_mean(labs: DataFrame, labels: DataFrame, name: str = "glucose") -> DataFrame:
    """Mean of the labs named exactly ``name`` per label, over lab rows.

    Rows are summed and counted per patient first, so the join and the final
    aggregation see one row per patient; the mean is total over count.
    """
    per_patient = (
        labs.where((F.col("result_name") == name) & ~F.isnan("value"))
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    )
    return (
        per_patient.join(labels, "patient_id", "inner")
        .groupBy("label")
        .agg(F.sum("n").alias("rows"), F.sum("total").alias("total"))
        .select(
            F.col("label").cast("int"),
            F.col("rows").cast("bigint"),
            (F.col("total") / F.col("rows")).alias("mean_value"),
        )
    )


def cohort_drug_prevalence(medications: DataFrame, labels: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per label and medicine, the patients ever ordered it and their share of the label."""
    pairs = (
        medications.where(F.col("patient_id").isNotNull() & F.col("medicine").isNotNull())
        .select("patient_id", "medicine")
        .distinct()
    )
    counts = (
        pairs.join(labels, "patient_id", "inner")
        .groupBy("label", "medicine")
        .agg(F.count(F.lit(1)).alias("patients"))
    )
    return counts.join(sizes.withColumnRenamed("patients", "cohort"), "label", "inner").select(
        F.col("label").cast("int"),
        "medicine",
        F.col("patients").cast("bigint"),
        (F.col("patients") / F.col("cohort")).alias("share"),
    )


def codes_per_patient(diagnoses: DataFrame) -> DataFrame:
    """Each patient's codes, one element per event row, sorted by code point.

    Codes are counted per patient first, so the shuffle carries distinct
    ``(patient, code)`` pairs with counts instead of every event row.
    """
    counted = (
        diagnoses.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = counted.groupBy("patient_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("code").isNotNull(), F.struct("code", "n")))).alias("c")
    )
    return grouped.select(
        "patient_id",
        F.flatten(F.transform("c", lambda x: F.array_repeat(x["code"], x["n"].cast("int")))).alias("codes"),
    )


def medicines_per_patient(medications: DataFrame) -> DataFrame:
    """Each patient's distinct medicines, sorted by code point."""
    pairs = medications.where(F.col("patient_id").isNotNull()).select("patient_id", "medicine").distinct()
    return pairs.groupBy("patient_id").agg(F.sort_array(F.collect_list("medicine")).alias("medicines"))


def distinct_patients(rows: DataFrame) -> DataFrame:
    """The distinct non-null patients of any event rows."""
    return _patients(rows)


def union_cohorts(cohorts: dict[int, DataFrame]) -> DataFrame:
    """UNION ALL of disjoint patient sets, each tagged with its label."""
    parts = [
        df.select("patient_id", F.lit(label).cast("int").alias("label")) for label, df in sorted(cohorts.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def except_patients(patients: DataFrame, *excluded: DataFrame) -> DataFrame:
    """Distinct patients of ``patients`` that are in none of ``excluded`` (EXCEPT DISTINCT)."""
    out = _patients(patients)
    for ex in excluded:
        out = out.subtract(_patients(ex))
    return out


def cohort_code_prevalence(diagnoses: DataFrame, labels: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per label and diagnosis code, the patients carrying it and their share of the label."""
    pairs = (
        diagnoses.where(F.col("patient_id").isNotNull() & F.col("code").isNotNull())
        .select("patient_id", "code")
        .distinct()
    )
    counts = pairs.join(labels, "patient_id", "inner").groupBy("label", "code").agg(F.count(F.lit(1)).alias("patients"))
    return counts.join(sizes.withColumnRenamed("patients", "cohort"), "label", "inner").select(
        F.col("label").cast("int"),
        "code",
        F.col("patients").cast("bigint"),
        (F.col("patients") / F.col("cohort")).alias("share"),
    )


def cohort_lab_summary(labs: DataFrame, labels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per label and normalized test: patients tested, rows, mean, and estimated
    median and 90th percentile of the non-NaN values.

    The exact figures come from one row of counts and sums per patient and
    test. The quantiles are Greenwald-Khanna summaries, merged on the map
    side, so a frequent test never moves to one task as raw rows.
    """
    values = labs.where(
        F.col("patient_id").isNotNull() & F.col("result_name").isNotNull() & ~F.isnan("value")
    ).select("patient_id", "ts", "result_name", "value")
    labels = labels.select("patient_id", "label")
    keys = ["label", "result_name"]
    figures = (
        values.groupBy("patient_id", "result_name")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
        .join(labels, "patient_id", "inner")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("patients"), F.sum("n").alias("rows"), F.sum("total").alias("total"))
    )
    quantiles = (
        join_sliced(values, labels, "inner")
        .groupBy(*keys)
        .agg(F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
    )
    return figures.join(quantiles, keys, "inner").select(
        F.col("label").cast("int"), "result_name", "patients", "rows",
        (F.col("total") / F.col("rows")).alias("mean_value"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
    )
