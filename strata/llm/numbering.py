"""Positions of rows inside groups, whatever the size of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_base


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``pos``, which counts the rows of each group from 0 in the given order (nulls first), and their number ``n``.

    The columns in ``group`` are never null.  Rows are sorted by group and order across all
    tasks, so a group of any size is spread over many; each task's part of a
    group then starts where the parts before it end.  The sorted rows are
    checkpointed, so positions survive a lost executor.
    """
    checkpoint_base(rows.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in (*group, *order)]
    placed = (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("_spot", F.monotonically_increasing_id())
                  .withColumn("_part", F.shiftrightunsigned("_spot", 33)).checkpoint())
    parts = placed.groupBy(*group, "_part").agg(F.min("_spot").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(*group, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                          F.sum("_rows").over(whole).alias("n"))
    return (placed.join(starts, [*group, "_part"]).withColumn("pos", F.col("_spot") + F.col("_shift"))
                  .drop("_spot", "_part", "_shift"))
