"""Numbering rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_engine.storage import ensure_checkpoint_dir


def ranked_within(rows: DataFrame, groups: list[str], order: str) -> DataFrame:
    """``rows`` with ``rank``, 1, 2, ... inside each group in ascending ``order``.

    A window would bring a whole group to one task. Here the rows are sorted in
    ranges over group and order, so a large group spans many tasks; each range
    numbers its own rows, and the sizes of a group's earlier ranges are added.
    The sorted rows are checkpointed, which fixes the ranges. Group columns must
    not be null, and ``order`` must be unique within a group.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [*groups, order]
    at = F.monotonically_increasing_id()
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", at).checkpoint()
    # The upper bits of the id are the range, the lower 33 the place in it.
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    rank = F.col("_at") - F.col("_first") + F.col("_before") + 1
    return placed.join(parts, [*groups, "_range"]).select(*rows.columns, rank.alias("rank"))
