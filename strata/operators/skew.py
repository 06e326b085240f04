"""Splitting hot keys before a keyed join.

A key that carries a large share of one side (the house customer, the
best-selling product) would put all of its rows into one join task.  Keys with
more than ``rows_per_split`` rows are counted with a partial (map-side)
aggregate and broadcast - there are at most rows / ``rows_per_split`` of them -
and each hot key is cut into
``ceil(rows / rows_per_split)`` sub-keys: the big side picks a sub-key from a
hash of the row (deterministic, so a recomputed task after a lost executor
lands its rows in the same place), the small side is copied once per sub-key.
Rows without a key match nothing but stay in an outer join; they are spread
over many sub-keys too.  Other keys keep sub-key 0.  Spark's adaptive skew handling covers what is
left.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
DEFAULT_ROWS_PER_SPLIT = 2_000_000
NULL_SPLITS = 4096
GROUPS = 1 << 16


def hot_keys(big: DataFrame, keys: Sequence[str], rows_per_split: int) -> DataFrame:
    """Keys of ``big`` with more than ``rows_per_split`` rows and their number of splits."""
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    counts = big.where(present).groupBy(*keys).count()
    return (counts.where(F.col("count") > rows_per_split)
                  .select(*keys, F.ceil(F.col("count") / F.lit(rows_per_split)).cast("int").alias("_splits")))


def hot_keys_of_table(table: DataFrame, key: str, rows_per_split: int) -> DataFrame:
    """As ``hot_keys``, for a table that is cheap to read twice and has many keys.

    Keys are counted in ``GROUPS`` groups first.  Only a group with more than
    ``rows_per_split`` rows can hold a hot key, so the other keys aren't dealt out.
    """
    rows = table.select(key, F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("_group"))
    large = hot_keys(rows.where(F.col(key).isNotNull()), ["_group"], rows_per_split).select("_group")
    return hot_keys(rows.join(F.broadcast(large), "_group", "left_semi"), [key], rows_per_split)


def split_hot_keys(big: DataFrame, small: DataFrame, big_keys: Sequence[str], small_keys: Sequence[str],
                   rows_per_split: int | None = DEFAULT_ROWS_PER_SPLIT,
                   hot: DataFrame | None = None, spread_by: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides; join on the keys plus ``_salt``.

    ``hot`` may be given as (keys..., _splits) - e.g. counted on an input of
    the big side, which avoids recomputing the big side just to count it.
    ``rows_per_split=None`` turns splitting off (both sides get salt 0).
    ``spread_by`` names the columns that tell a hot key's rows apart (default:
    all); columns that nothing else needs then don't have to be carried here.
    """
    if rows_per_split is None:
        return big.withColumn(SALT, F.lit(0)), small.withColumn(SALT, F.lit(0))
    if hot is None:
        hot = hot_keys(big, big_keys, rows_per_split)
    hot = F.broadcast(hot)
    hk = [f"_hk{i}" for i in range(len(big_keys))]
    src_keys = [c for c in hot.columns if c != "_splits"]
    hot_big = hot.select(*[F.col(k).alias(h) for k, h in zip(src_keys, hk)], "_splits")
    cond = [big[k] == hot_big[h] for k, h in zip(big_keys, hk)]
    row_hash = F.xxhash64(*[F.col(c) for c in spread_by or big.columns])
    no_key = reduce(Column.__or__, [F.col(k).isNull() for k in big_keys])
    big_s = (big.join(hot_big, cond, "left")
                .withColumn(SALT, F.when(no_key, F.pmod(row_hash, F.lit(NULL_SPLITS)).cast("int"))
                                   .when(F.col("_splits").isNull(), F.lit(0))
                                   .otherwise(F.pmod(row_hash, F.col("_splits")).cast("int")))
                .drop("_splits", *hk))
    hot_small = hot.select(*[F.col(k).alias(h) for k, h in zip(src_keys, hk)], "_splits")
    cond_s = [small[k] == hot_small[h] for k, h in zip(small_keys, hk)]
    small_s = (small.join(hot_small, cond_s, "left")
                    .withColumn(SALT, F.explode(F.when(F.col("_splits").isNull(), F.array(F.lit(0)))
                                                 .otherwise(F.sequence(F.lit(0), F.col("_splits") - 1))))
                    .drop("_splits", *hk))
    return big_s, small_s
