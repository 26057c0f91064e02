"""Feeds as unbounded streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_engine.sources.feeds import SCHEMAS, table_path
from cohort_engine.storage import path_is_dir


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet folder, or a single parquet file, read as a stream of new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed ``name`` of the extract in ``data_dir`` as a stream."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name], max_files_per_trigger)
