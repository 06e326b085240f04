"""Top-k rows per group without putting a whole group into one task.

Rows are first ranked inside (group, bucket) sub-groups, where the bucket is a
hash of a tie-breaking column; only each sub-group's best k survive, and the
final ranking per group then sees at most ``buckets * k`` rows.  The result
equals a single ``row_number()`` over the group when the ordering is total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    spread_by: str, buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    pre = (df.withColumn("_local", F.row_number().over(local))
             .where(F.col("_local") <= k).drop("_local"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (pre.withColumn(rank_name, F.row_number().over(final).cast("int"))
               .where(F.col(rank_name) <= k))
