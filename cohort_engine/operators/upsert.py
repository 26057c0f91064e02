"""Upserts into persisted parquet tables kept as numbered snapshots.

Plain parquet has no in-place update, so a merge writes the merged table as
a new snapshot folder ``snapshot-<n>`` and readers take the newest complete
one (the one with Spark's ``_SUCCESS`` marker). A merge reads snapshot n and
writes n + 1, never the folder it reads, and merging rows that are already
applied gives the same table again, so re-runs and retried batches are safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_PREFIX = "snapshot-"


class VersionedTable:
    """A keyed table persisted as numbered full snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Numbers of the complete snapshots, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[len(SNAPSHOT_PREFIX):]))
        return sorted(found)

    def location(self, version: int) -> str:
        return f"{self.root}/{SNAPSHOT_PREFIX}{version:08d}"

    def current(self) -> DataFrame:
        """The newest snapshot, or an empty table before the first merge."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.location(versions[-1]))

    def snapshot(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.location(version))

    def merge(
        self,
        updates: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
    ) -> int:
        """Write ``resolve(current, updates)`` as the next snapshot (or as
        ``version``, reading the snapshot before it) and return its number."""
        versions = self.versions()
        if version is None:
            version = (versions[-1] + 1) if versions else 1
        previous = [v for v in versions if v < version]
        base = self.snapshot(previous[-1]) if previous else self.spark.createDataFrame([], self.schema)
        merged = resolve(base, updates.select(*self.schema.fieldNames()))
        merged.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.location(version))
        return version


def encounter_winners(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per encounter: the largest ``loaded_at`` wins, then the larger
    ``encounter_datetime`` text, then the larger ``member_id``; nulls are smallest."""
    rows = current.unionByName(incoming)
    best = rows.groupBy("encounter_id").agg(
        F.max(F.struct("loaded_at", "encounter_datetime", "member_id")).alias("w")
    )
    return best.select("encounter_id", "w.member_id", "w.encounter_datetime", "w.loaded_at")


def replace_by_key(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A resolver where rows of the update replace current rows with equal keys."""

    def resolve(current: DataFrame, updates: DataFrame) -> DataFrame:
        kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
        return kept.unionByName(updates)

    return resolve
