"""Picking whole rows by a key while leaving every column as it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that helper columns can't clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns])


def pick_rows(docs: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``key`` occurs in the one column of ``wanted``; of repeated rows one stays.

    ``key`` is a string that is never null.  The join and the numbering use the
    same partitioning by key, so rows travel once.
    """
    name = wanted.columns[0]
    found = docs.select(packed(docs).alias("row"), key.alias(name)).join(wanted, name, "left_semi")
    number = F.row_number().over(Window.partitionBy(name).orderBy(name))
    return found.withColumn("number", number).where("number = 1").select("row.*")
