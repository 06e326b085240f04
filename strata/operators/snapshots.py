"""What changed between two full snapshots of a table that has neither write times nor a log of deletions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_RANGE = 10_000


def row_digest(rows: DataFrame) -> Column:
    """64-bit hash of all columns; Spark's hash passes over nulls, so where they are is hashed too."""
    return F.xxhash64(*[rows[c] for c in rows.columns], *[rows[c].isNull() for c in rows.columns])


def _digests(rows: DataFrame, key: str, name: str) -> DataFrame:
    row = row_digest(rows)
    return rows.groupBy(_range(key).alias("range")).agg(
        F.struct(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).alias(name))


def _range(key: str) -> Column:
    return F.floor(F.col(key) / KEYS_PER_RANGE)


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key that differs: ``key``, ``change``, ``changed_columns`` and the ``row`` as it is now (null if deleted).

    Both snapshots have the same columns, an integer key and one row per key.
    Digests of key ranges are compared first; only rows of ranges that differ are
    then sorted and joined, so a day with few changes moves few rows.
    """
    differ = (_digests(old, key, "was").join(_digests(new, key, "now"), "range", "full")
              .where(~F.col("was").eqNullSafe(F.col("now"))).select("range"))
    sides = [rows.join(differ, _range(key) == F.col("range"), "left_semi").select(F.col(key), F.struct(*rows.columns).alias(name))
             for rows, name in ((old, "was"), (new, "row"))]
    columns = [F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in old.columns if c != key]
    change = F.when(F.col("was").isNull(), "inserted").when(F.col("row").isNull(), "deleted").otherwise("updated")
    found = sides[0].join(sides[1], key, "full").withColumn("change", change).withColumn(
        "changed_columns", F.when(F.col("change") == "updated", F.array_compact(F.array(*columns))).otherwise(F.array().cast("array<string>")))
    return found.where((F.col("change") != "updated") | (F.size("changed_columns") > 0)).select(key, "change", "changed_columns", "row")
