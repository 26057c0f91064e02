"""Purity from weighted cells and from one row per sample."""

import pytest
from pyspark.sql import functions as F

from cohort_engine.operators import metrics

# Cluster -> weights of labels 1, 2 and 3.
TABLES = [
    ({1: (0, 1, 5), 2: (1, 4, 1), 3: (3, 0, 2)}, 12 / 17),
    ({1: (0, 53, 10), 2: (0, 1, 60), 3: (0, 16, 0)}, 129 / 140),
]


def _cells(spark, table):
    rows = [(c, label, w) for c, ws in table.items() for label, w in zip((1, 2, 3), ws) if w]
    return spark.createDataFrame(rows, "cluster int, label int, weight bigint")


@pytest.mark.parametrize("table, expected", TABLES)
def test_weighted(spark, table, expected):
    row = metrics.purity_weighted(_cells(spark, table)).first()
    assert row.purity == pytest.approx(expected) and row.n == sum(sum(w) for w in table.values())


@pytest.mark.parametrize("table, expected", TABLES)
def test_expanded_rows_agree(spark, table, expected):
    cells = _cells(spark, table)
    samples = cells.select("cluster", "label", F.explode(F.array_repeat(F.lit(1), F.col("weight").cast("int"))))
    assert metrics.purity(samples).first().purity == pytest.approx(expected)
    renamed = samples.select((F.col("cluster") * 10 + 7).alias("cluster"), (4 - F.col("label")).alias("label"))
    assert metrics.purity(renamed).first().purity == pytest.approx(expected)


def test_empty_is_null(spark):
    row = metrics.purity(spark.createDataFrame([], "cluster int, label int")).first()
    assert row.purity is None and row.n == 0


def test_stand_in_clusters(spark):
    labels = spark.createDataFrame([("000000017", 1), ("123456789x", 2), ("12345", 3), ("abc", 1)], "patient_id string, label int")
    got = {r.patient_id: r.cluster for r in metrics.stand_in_clusters(labels).collect()}
    assert got == {"000000017": 17 % 3, "123456789x": 123456789 % 3}
    majority = {r.cluster: (r.size, r.majority) for r in metrics.cluster_majority(metrics.contingency_counts(metrics.stand_in_clusters(labels))).collect()}
    assert majority == {2: (1, 1), 0: (1, 1)}
