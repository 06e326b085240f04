"""Rows that another table mentions are all found."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.mentions import mark_mentioned, only_mentioned
from strata.operators.skew import hot_keys, hot_keys_of_table


def test_every_mentioned_row_is_kept_and_most_others_are_not(spark):
    rows = spark.range(-20_000, 20_000).select("id", (F.col("id") % 5).alias("other"))
    ids = rows.where("id % 10 = 3").select(F.col("id").alias("wanted")).unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS wanted"))
    marked = mark_mentioned(rows, "id", ids, 2_000)
    assert marked.count() == 40_000 and marked.where("id % 10 = 3 AND NOT _mentioned").isEmpty()
    kept = only_mentioned(rows, "id", ids, 2_000)
    assert kept.columns == rows.columns and 2_000 <= kept.count() < 6_000
    assert only_mentioned(rows, "id", ids.limit(0), 0).isEmpty()


def test_hot_keys_of_a_table_are_those_counted_one_by_one(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias("k"))
    for limit in (10, 1_000, 2_000):
        found = sorted(map(tuple, hot_keys_of_table(rows, "k", limit).collect()))
        assert found == sorted(map(tuple, hot_keys(rows, ["k"], limit).collect())) and len(found) == (limit < 1_667)
