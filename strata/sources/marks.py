"""High-water marks of incremental imports.

The tracking table holds one row per source table: ``last_value`` is the
largest check-column value imported so far, as text ('yyyy-MM-dd HH:mm:ss'
for times, a decimal integer for ids).  Marks are compared by their declared
type, never as text, so '10' beats '9'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import format_seconds, parse_mark_ts
from strata.specs import SOURCE_TABLES, SourceTable


def source_specs(spark: SparkSession) -> DataFrame:
    """The four source tables with their kind of mark and default (a fixed, tiny frame)."""
    return spark.createDataFrame([(t.name, t.kind, t.default_mark) for t in SOURCE_TABLES],
                                 "table_name string, kind string, default_mark string")


def lookup_marks(tracking: DataFrame) -> DataFrame:
    """One row per source table: the stored mark, or its default with ``is_default``.

    Table names match exactly; rows for other tables are ignored.  Reading
    the tracking table must succeed - a failure is raised, never defaulted.
    """
    spark = tracking.sparkSession
    stored = (tracking.where(F.col("last_value").isNotNull())
                      .groupBy(F.col("table_name").alias("_t")).agg(F.max("last_value").alias("_v")))
    j = source_specs(spark).join(stored, F.col("table_name") == F.col("_t"), "left")
    return j.select("table_name", F.coalesce(F.col("_v"), F.col("default_mark")).alias("last_value"),
                    F.col("_v").isNull().alias("is_default"), "kind")


def mark_value(table: SourceTable, check: Column) -> Column:
    """A check-column value rendered as mark text."""
    if table.kind == "id":
        return check.cast("bigint").cast("string")
    return format_seconds(check)


def batch_max(df: DataFrame, table: SourceTable) -> DataFrame:
    """(table_name, batch_value): the largest check value of an extract, nulls ignored."""
    return df.agg(mark_value(table, F.max(table.check_col)).alias("batch_value")).select(
        F.lit(table.name).alias("table_name"), "batch_value")


def greater_mark(kind: Column, old: Column, new: Column) -> Column:
    """The greater of two marks compared by type; the old mark when ``new`` is null."""
    as_id = F.when(old.cast("decimal(38,0)") >= new.cast("decimal(38,0)"), old).otherwise(new)
    as_ts = F.when(parse_mark_ts(old) >= parse_mark_ts(new), old).otherwise(new)
    return F.when(new.isNull(), old).when(old.isNull(), new).when(kind == "id", as_id).otherwise(as_ts)


def advance(old_marks: DataFrame, batch_values: DataFrame, load_date: str) -> DataFrame:
    """New tracking rows: per source table the greater of old mark and batch maximum."""
    j = old_marks.join(batch_values, "table_name", "left")
    return j.select("table_name", greater_mark(F.col("kind"), F.col("last_value"), F.col("batch_value"))
                    .alias("last_value"), F.lit(load_date).alias("last_load_date"))
