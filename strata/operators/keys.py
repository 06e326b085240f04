"""Dense, repeatable 64-bit keys.

``row_number()`` over a global order would pull every row into one task.
Instead rows are range-partitioned on the sort key (Spark samples the
boundaries, so even a single hot key is spread over several partitions),
sorted inside each partition, and given a local position with
``monotonically_increasing_id`` (partition index in the high bits, row
position in the low 33 bits).  That numbered frame is checkpointed so the
positions are fixed, the per-partition counts (one row per partition, a proven
size bound) become offsets by a running sum, and a broadcast join turns local
positions into dense global keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_base

_LOW_BITS = (1 << 33) - 1


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def max_key(df: DataFrame, column: str = "surrogate_key") -> int:
    """Largest value of a key column, 0 for an empty frame (a single scalar)."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def dense_keys(df: DataFrame, order_by: Sequence[str | Column], after: int = 0,
               name: str = "surrogate_key", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = after + 1, after + 2, ... in the given total order.

    The result is the same for any partitioning or row order of the input;
    rows equal in every ordering column may swap keys, so callers order by a
    key that is unique or accept that equal rows are interchangeable.
    """
    spark = df.sparkSession
    checkpoint_base(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    order = _order(order_by)
    tagged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_rowid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftrightunsigned("_rowid", 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_base"))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    key = (F.lit(after).cast("bigint") + F.col("_base") + F.col("_rowid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
    return numbered.select(key.alias(name), *[F.col(c) for c in df.columns])


def continue_sequence(existing_max: int | None, new_rows: DataFrame, order_by: Sequence[str | Column],
                      name: str, default_max: int) -> DataFrame:
    """Number new rows after the largest existing id (``default_max`` when there is none)."""
    start = default_max if existing_max is None else existing_max
    return dense_keys(new_rows, order_by, after=start, name=name)
