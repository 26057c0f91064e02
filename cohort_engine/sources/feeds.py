"""The four raw clinical feeds and the allow-list table, read with fixed schemas.

Every feed column is read as text (ids, codes, times and values exactly as
sent); only ``encounter_id`` is a number and ``loaded_at`` a timestamp. No
schema is inferred, so ``250.00`` stays ``250.00`` and ``000012345`` keeps its
zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENCOUNTERS = StructType(
    [
        StructField("encounter_id", LongType()),
        StructField("member_id", StringType()),
        StructField("encounter_datetime", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)
ENCOUNTER_DX = StructType(
    [StructField("encounter_id", LongType()), StructField("code_id", StringType())]
)
LAB_RESULTS = StructType(
    [
        StructField("member_id", StringType()),
        StructField("date_resulted", StringType()),
        StructField("result_name", StringType()),
        StructField("numeric_result", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)
MEDICATION_ORDERS = StructType(
    [
        StructField("member_id", StringType()),
        StructField("order_date", StringType()),
        StructField("drug_name", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)
FEATURE_LISTS = StructType(
    [
        StructField("list_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

SCHEMAS = {
    "encounters": ENCOUNTERS,
    "encounter_dx": ENCOUNTER_DX,
    "lab_results": LAB_RESULTS,
    "medication_orders": MEDICATION_ORDERS,
    "feature_lists": FEATURE_LISTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawFeeds:
    """The four raw feeds of one extract."""

    encounters: DataFrame
    encounter_dx: DataFrame
    lab_results: DataFrame
    medication_orders: DataFrame


def read_feeds(spark: SparkSession, data_dir: str) -> RawFeeds:
    """Read the four feeds of the extract in ``data_dir``."""
    return RawFeeds(
        encounters=read_table(spark, data_dir, "encounters"),
        encounter_dx=read_table(spark, data_dir, "encounter_dx"),
        lab_results=read_table(spark, data_dir, "lab_results"),
        medication_orders=read_table(spark, data_dir, "medication_orders"),
    )


def register_views(spark: SparkSession, data_dir: str, names=tuple(SCHEMAS)) -> list[str]:
    """Register each feed as a temporary view named after its table, for SQL."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)
