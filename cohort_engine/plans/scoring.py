"""Scoring jobs: purity, the embedding models, clustering and the main experiment."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_engine.operators import approx, clustering, features, metrics, phenotype
from cohort_engine.plans.extract import Extract
from cohort_engine.storage import write_and_read

EMBEDDING_DIM = 64


def _stand_in_cells(ex: Extract) -> DataFrame:
    return metrics.contingency_counts(metrics.stand_in_clusters(ex.labels))


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per stand-in cluster (id modulo 3) and label."""
    return _stand_in_cells(Extract(spark, data_dir))


def cluster_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and largest label group of each stand-in cluster."""
    return metrics.cluster_majority(_stand_in_cells(Extract(spark, data_dir)))


def purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purity of the stand-in clusters against the labels, from one row per patient."""
    return metrics.purity(metrics.stand_in_clusters(Extract(spark, data_dir).labels))


def purity_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purity of the stand-in clusters from pre-counted cells."""
    return metrics.purity_weighted(_stand_in_cells(Extract(spark, data_dir)))


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per diagnosis code."""
    return approx.approx_patients_per_code(Extract(spark, data_dir).diagnoses)


def approx_lab_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile per lab test."""
    return approx.approx_lab_value_quantiles(Extract(spark, data_dir).labs)


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return clustering.complete_arrays(table, "embedding", EMBEDDING_DIM)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings centred and scaled per dimension."""
    return clustering.standardize(_embeddings(spark, data_dir), "vec_id", "embedding")


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten principal components of the standardized embeddings."""
    emb = _embeddings(spark, data_dir)
    return clustering.components_table(spark, clustering.fit_projection(emb, "embedding"))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized embeddings projected onto the top ten components."""
    emb = _embeddings(spark, data_dir)
    return clustering.project(clustering.fit_projection(emb, "embedding"), emb, "vec_id", "embedding")


def _projected_embeddings(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Projected embeddings, written once: the fits and the assignments all read them."""
    emb = _embeddings(spark, data_dir)
    projected = clustering.project(clustering.fit_projection(emb, "embedding"), emb, "vec_id", "embedding")
    return write_and_read(spark, projected, Extract(spark, data_dir).location(f"{job}/embeddings_projected"))


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means (k = 3) assignments of the projected embeddings."""
    return clustering.assign(_projected_embeddings(spark, data_dir, "kmeans_assign"), "vec_id", ("kmeans",))["kmeans"]


def gmm_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-mixture (k = 3) assignments of the projected embeddings."""
    return clustering.assign(_projected_embeddings(spark, data_dir, "gmm_assign"), "vec_id", ("gmm",))["gmm"]


def score_clusterings(spark: SparkSession, tuples: DataFrame, labels: DataFrame, location: str) -> DataFrame:
    """Cluster the patients' feature vectors both ways and score each against the labels.

    The vectors are standardized over the patients with features and
    projected onto their top principal components without being densified.
    The projected rows are written to ``location`` once, so the row count,
    both fits and the assignments read them instead of recomputing the
    projection. Two rows ``(algorithm, purity, n)``; ``n`` counts the patients
    that have both a vector and a label.
    """
    index = features.feature_index(tuples)
    sparse = features.sparse_vectors(tuples, index)
    projection = clustering.fit_sparse_projection(sparse)
    indexed = features.indexed_feature_tuples(tuples, index)
    projected = write_and_read(spark, clustering.project_sparse(spark, projection, indexed), location)
    fitted = clustering.assign(projected, "patient_id")
    rows = []
    for name in ("kmeans", "gmm"):
        scored = fitted[name].join(labels, "patient_id", "inner")
        rows.append(metrics.purity(scored).select(F.lit(name).alias("algorithm"), "purity", "n"))
    return rows[0].unionByName(rows[1])


def cluster_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means and Gaussian-mixture purity of the patients' feature vectors."""
    ex = Extract(spark, data_dir)
    tuples = write_and_read(spark, ex.feature_tuples, ex.location("cluster_and_score/feature_tuples"))
    labels = write_and_read(spark, ex.labels, ex.location("cluster_and_score/phenotype_labels"))
    return score_clusterings(spark, tuples, labels, ex.location("cluster_and_score/patients_projected"))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main experiment: label once, then cluster and score on all features and
    on allow-listed features, giving four purities.

    The events are loaded from the raw feeds once and the label table is
    written once; both feature sets are built from the written events.
    """
    ex = Extract(spark, data_dir)
    run = "feature_set_comparison"
    dx = write_and_read(spark, ex.diagnoses, ex.location(f"{run}/diagnosis_events"))
    med = write_and_read(spark, ex.medications, ex.location(f"{run}/medication_events"))
    lab = write_and_read(spark, ex.labs, ex.location(f"{run}/lab_events"))
    facts = phenotype.patient_facts(dx, med, lab, ex.criteria)
    labels = write_and_read(spark, phenotype.phenotype_labels(facts), ex.location(f"{run}/phenotype_labels"))
    dx_f, lab_f, med_f = features.diagnosis_features(dx), features.lab_features(lab), features.medication_features(med)
    sets = {
        "all": features.feature_tuples(dx_f, lab_f, med_f),
        "filtered": features.allow_listed_feature_tuples(dx_f, lab_f, med_f, ex.allow_lists),
    }

    def run_set(name: str) -> DataFrame:
        scored = score_clusterings(
            spark,
            write_and_read(spark, sets[name], ex.location(f"{run}/feature_tuples_{name}")),
            labels,
            ex.location(f"{run}/patients_projected_{name}"),
        )
        return scored.select(F.lit(name).alias("feature_set"), "algorithm", "purity", "n")

    # The two feature sets are independent: fit them concurrently.
    with ThreadPoolExecutor(max_workers=len(sets)) as pool:
        rows = list(pool.map(run_set, list(sets)))
    return reduce(lambda a, b: a.unionByName(b), rows)


