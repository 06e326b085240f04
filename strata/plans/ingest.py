"""Staging and import-mark queries over a folder of staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import epoch_millis
from strata.sources import marks as mk
from strata.sources.staging import (add_partitions, batch_folder, create_staging_table, land, read_landed,
                                    read_tracking)
from strata.plans.common import load_dates, staged
from strata.session import list_subdirs, new_work_dir
from strata.specs import SOURCE_TABLES, STAGED_SCHEMAS, TRACKING_SCHEMA


def read_staging_typed(spark: SparkSession, folder: str) -> DataFrame:
    """All staged product batches with last_updated as epoch ms; load_date stays a string."""
    p = staged(spark, folder, "staged_products")
    return p.select("product_id", "product_name", "category", "price",
                    epoch_millis("last_updated").alias("last_updated"), "load_date")


def lookup_import_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Each source table's stored mark, or its default when none is stored."""
    return mk.lookup_marks(read_tracking(spark, folder)).select("table_name", "last_value", "is_default")


def advance_import_marks(spark: SparkSession, folder: str, load: str | None = None,
                         root: str | None = None) -> DataFrame:
    """New marks from the stored ones and staged batch ``load`` (default: the newest batch).

    The new tracking table replaces the old one in a single write.
    """
    target = load or load_dates(spark, folder)[-1]
    old = mk.lookup_marks(read_tracking(spark, folder))
    values = None
    for t in SOURCE_TABLES:
        b = mk.batch_max(staged(spark, folder, t.staged).where(F.col("load_date") == target), t)
        values = b if values is None else values.unionByName(b)
    new = mk.advance(old, values, target)
    out = root or new_work_dir(spark, "tracking")
    new.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.schema(TRACKING_SCHEMA).parquet(out)


def land_snapshot_and_increment(spark: SparkSession, folder: str, load: str | None = None, mode: str = "increment",
                                root: str | None = None) -> DataFrame:
    """Land the staged headers of batch ``load`` under ``root/staged_orders`` and read the folder back.

    The batch is first landed as a snapshot, then landed again in ``mode``:
    an increment of the same batch leaves the folder unchanged, a snapshot
    replaces it - either way it holds exactly the batch.
    """
    target = load or load_dates(spark, folder)[-1]
    out = root or new_work_dir(spark, "landing")
    batch = staged(spark, folder, "staged_orders").where(F.col("load_date") == target)
    land(batch, out, "staged_orders", target, mode="snapshot")
    land(batch, out, "staged_orders", target, mode=mode)
    return read_landed(spark, out, "staged_orders", target, STAGED_SCHEMAS["staged_orders"])


def register_staging_partitions(spark: SparkSession, folder: str, root: str | None = None,
                                table: str | None = None) -> DataFrame:
    """Land staged customers one folder per batch, declare a staging table and attach every folder.

    Landing is one partitioned write; attaching runs ``ADD IF NOT EXISTS``
    once per folder, so repeating it changes nothing.  Returns rows per
    registered partition as read through the catalog.
    """
    out = root or new_work_dir(spark, "staging")
    name = table or f"staging_customers_{out.rsplit('-', 1)[-1]}"
    rows = staged(spark, folder, "staged_customers")
    (rows.hint("rebalance", "load_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_date")
         .parquet(f"{out}/staged_customers"))
    create_staging_table(spark, name, STAGED_SCHEMAS["staged_customers"], f"{out}/staged_customers")
    dates = [sub.split("=", 1)[1] for sub in list_subdirs(spark, f"{out}/staged_customers")
             if sub.startswith("load_date=")]
    add_partitions(spark, name, [(d, batch_folder(out, "staged_customers", d)) for d in dates])
    return spark.table(name).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))
