"""Cluster purity against class labels.

Purity = (sum over clusters of the largest class count in the cluster) / N.
It is computed from contingency cells ``(cluster, label, weight)``: one row
per sample gives weight 1 each; pre-counted cells are used as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stand_in_clusters(labels: DataFrame, k: int = 3) -> DataFrame:
    """A deterministic stand-in clustering: the first nine id digits modulo ``k``.

    Patients whose id does not start with nine digits are left out.
    """
    head = F.substring(F.col("patient_id"), 1, 9)
    return labels.where(head.rlike("^[0-9]{9}$")).select(
        "patient_id",
        F.pmod(head.cast("bigint"), F.lit(k)).cast("int").alias("cluster"),
        F.col("label").cast("int"),
    )


def contingency_counts(
    assignments: DataFrame, cluster: str = "cluster", label: str = "label", weight: str | None = None
) -> DataFrame:
    """Cells ``(cluster, label, weight)``: samples (or summed weights) per pair."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return assignments.groupBy(
        F.col(cluster).cast("int").alias("cluster"), F.col(label).cast("int").alias("label")
    ).agg(agg.cast("bigint").alias("weight"))


def cluster_majority(cells: DataFrame) -> DataFrame:
    """Per cluster, its total weight and the weight of its largest label."""
    return cells.groupBy("cluster").agg(
        F.sum("weight").cast("bigint").alias("size"), F.max("weight").cast("bigint").alias("majority")
    )


def purity_weighted(cells: DataFrame) -> DataFrame:
    """One row ``(purity, n)`` from contingency cells; purity is null when n is 0."""
    totals = cluster_majority(cells).agg(
        F.sum("majority").alias("majority"), F.sum("size").alias("n")
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return totals.select(
        F.when(n > 0, F.col("majority") / F.col("n")).cast("double").alias("purity"), n.alias("n")
    )


def purity(assignments: DataFrame, cluster: str = "cluster", label: str = "label") -> DataFrame:
    """One row ``(purity, n)`` from one ``(cluster, label)`` row per sample."""
    return purity_weighted(contingency_counts(assignments, cluster, label))


def cluster_profile(assignments: DataFrame, tuples: DataFrame) -> DataFrame:
    """How common each feature is in each cluster, and by what factor more so than in all clusters.

    ``assignments`` has one row ``(patient_id, cluster)`` per patient. One row per
    cluster and feature that a patient of it has: the cluster's ``size``, the
    ``patients`` with the feature, their ``share``, and ``lift``, the share over
    that of all clustered patients.
    """
    has = tuples.select("patient_id", "feature").distinct().join(assignments, "patient_id")
    counts = has.groupBy("cluster", "feature").agg(F.count(F.lit(1)).alias("patients"))
    sizes = assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    everywhere = counts.groupBy("feature").agg(F.sum("patients").alias("with_feature"))
    total = assignments.count()
    share = F.col("patients") / F.col("size")
    return counts.join(sizes, "cluster").join(everywhere, "feature").select(
        F.col("cluster").cast("int").alias("cluster"), "feature", "size", "patients", share.alias("share"),
        (share / (F.col("with_feature") / F.lit(total))).alias("lift"),
    )
