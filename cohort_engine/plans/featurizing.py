"""Feature jobs: feature tables, allow-lists, vocabulary, vectors and their text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_engine.operators import features, filters
from cohort_engine.plans.extract import Extract
from cohort_engine.sources import delimited
from cohort_engine.storage import write_and_read


def diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis events per patient and code."""
    return Extract(spark, data_dir).dx_features


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medication events per patient and normalized drug name."""
    return Extract(spark, data_dir).med_features


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lab value per patient and normalized test name."""
    return Extract(spark, data_dir).lab_features


def _written_tuples(ex: Extract, job: str) -> DataFrame:
    """The feature tuples written once into the job's own folder and read back,
    so that jobs which pass over them several times (index, then vectors) do
    not recompute them, and no job overwrites files another job returned."""
    return write_and_read(ex.spark, ex.feature_tuples, ex.location(f"{job}/feature_tuples"))


def feature_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole feature job: all features of all patients, written to the feature table."""
    ex = Extract(spark, data_dir)
    return write_and_read(spark, ex.feature_tuples, ex.location("feature_tuples"))


def allow_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three allow-lists as one table of entries."""
    return Extract(spark, data_dir).allow_lists


def allow_listed_feature_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features named in the allow-list of their own domain."""
    return Extract(spark, data_dir).allow_listed_tuples


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feature names, their number and the patients having each."""
    return features.feature_vocabulary(Extract(spark, data_dir).feature_tuples)


def feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature names numbered from 0 in code-point order."""
    return features.feature_index(Extract(spark, data_dir).feature_tuples).select("feature", "idx")


def indexed_feature_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature tuples with their vector positions."""
    return features.indexed_feature_tuples(_written_tuples(Extract(spark, data_dir), "indexed_feature_tuples"))


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse feature vector per patient."""
    return features.sparse_vectors(_written_tuples(Extract(spark, data_dir), "sparse_vectors"))


def dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's vector as a full array."""
    return features.dense_vectors(features.sparse_vectors(_written_tuples(Extract(spark, data_dir), "dense_vectors")))


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse vectors paired with phenotype labels."""
    ex = Extract(spark, data_dir)
    return features.labelled_vectors(features.sparse_vectors(_written_tuples(ex, "labelled_vectors")), ex.labels)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, patients and lab means per feature and UTC event year."""
    ex = Extract(spark, data_dir)
    return features.feature_drift(ex.diagnoses, ex.medications, ex.labs)


def sample_by_id_modulo(spark: SparkSession, data_dir: str, m: int = 17) -> DataFrame:
    """Whole patients sampled from the feature tuples by numeric id modulo ``m``."""
    return filters.sample_by_id_modulo(Extract(spark, data_dir).feature_tuples, m)


def export_labels_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labels as tab-separated text and return them read back."""
    ex = Extract(spark, data_dir)
    location = ex.location("phenotype_labels_tsv")
    delimited.write_tsv(ex.labels, location, ["patient_id", "label"])
    return delimited.read_labels_tsv(spark, location)


def read_labels_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels in the export's format with a fixed schema (exporting them
    first into this job's own folder)."""
    ex = Extract(spark, data_dir)
    location = ex.location("read_labels_tsv/phenotype_labels_tsv")
    delimited.write_tsv(ex.labels, location, ["patient_id", "label"])
    return delimited.read_labels_tsv(spark, location)


def export_feature_tuples_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature tuples as tab-separated text and return them read back."""
    ex = Extract(spark, data_dir)
    location = ex.location("feature_tuples_tsv")
    delimited.write_tsv(ex.feature_tuples, location, ["patient_id", "feature", "value"])
    return delimited.read_feature_tuples_tsv(spark, location)


def read_feature_tuples_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feature tuples in the export's format with no quoting (exporting
    them first into this job's own folder)."""
    ex = Extract(spark, data_dir)
    location = ex.location("read_feature_tuples_tsv/feature_tuples_tsv")
    delimited.write_tsv(ex.feature_tuples, location, ["patient_id", "feature", "value"])
    return delimited.read_feature_tuples_tsv(spark, location)


