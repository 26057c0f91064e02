"""Where jobs write their tables.

Jobs persist their outputs (event tables, labels, features, stream state) in
a shared folder that every executor can reach. The folder is the one the
cluster names in ``spark.checkpoint.dir``;
``spark.cohort.workspace`` overrides it. Only a local-mode session without
either setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.cohort.workspace"


def workspace_root(spark: SparkSession) -> str:
    """The shared folder jobs write under."""
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if not root and spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="cohort-workspace-")
        if root:
            # Kept in the session, so that all its jobs write to the same folder.
            spark.conf.set(WORKSPACE_CONF, root)
    if root:
        return root.rstrip("/")
    raise RuntimeError(
        "No shared folder to write to: set spark.checkpoint.dir (or "
        f"{WORKSPACE_CONF}) to a folder that all executors can reach."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set under the workspace only
    when the session names none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{workspace_root(spark)}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def dataset_tag(data_dir: str) -> str:
    """A short, stable folder name for one input folder."""
    name = re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.rstrip("/").rsplit("/", 1)[-1])[:40]
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{name}-{digest}"


def table_location(spark: SparkSession, data_dir: str, table: str) -> str:
    """Location of a job's output table for the tables in ``data_dir``."""
    return f"{workspace_root(spark)}/cohort_engine/{dataset_tag(data_dir)}/{table}"


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as parquet, replacing what a previous run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def write_and_read(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Persist ``df`` and return the written table, cutting the lineage."""
    write_table(df, location)
    return spark.read.schema(df.schema).parquet(location)


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a folder on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
