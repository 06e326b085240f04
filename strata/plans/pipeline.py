"""End-to-end runs: import the sources, then load the warehouse from the landed staging.

``run_initial`` is the one-time path (full import, marks seeded, dimensions and
fact built from the snapshot batch); ``run_daily`` is the scheduled path
(incremental import, then dimensions before the fact).  Both take the load
date explicitly, so a rerun of the same date leaves the same tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from strata.plans.warehouse import STAGED_NAMES, Warehouse
from strata.sources import ingest
from strata.specs import FIRST_LOAD, SOURCE_TABLES, STAGED_SCHEMAS

# Order dates may lie far in the future or the past, so the mark of headers is their growing id.
TABLES = tuple(replace(t, check_col="order_id", kind="id") if t.name == "orders" else t for t in SOURCE_TABLES)
# Headers change and lines arrive late without a time of writing, so a mark would miss them.
COMPARED = ("orders", "order_details")


def landed_schema(table: str) -> StructType:
    """Staging schema as the import lands it: source times as epoch milliseconds."""
    fields = [StructField(f.name, LongType()) if f.name in ("last_updated", "order_date") else f
              for f in STAGED_SCHEMAS[table].fields]
    return StructType(fields)


def landed_staging(spark: SparkSession, staging_root: str) -> dict[str, DataFrame]:
    """Every landed batch of the four staging tables (partition column load_date as a string)."""
    return {t: spark.read.schema(landed_schema(t)).option("basePath", f"{staging_root}/{t}")
                 .parquet(f"{staging_root}/{t}")
            for t in STAGED_NAMES}


def run_initial(spark: SparkSession, sources: dict[str, DataFrame], staging_root: str, warehouse_root: str,
                load_date: str = FIRST_LOAD, prefix: str = "") -> dict[str, int]:
    """Full import of every source table, then the first warehouse load.

    Afterwards both dimensions and the fact can be read by name; later loads appear there by themselves.
    """
    ingest.initial_import(spark, sources, staging_root, load_date, prefix=prefix, tables=TABLES)
    warehouse = Warehouse(spark, warehouse_root, landed_staging(spark, staging_root))
    counts = warehouse.initial_load(load_date)
    warehouse.publish(prefix)
    return counts


def run_daily(spark: SparkSession, sources: dict[str, DataFrame], staging_root: str, warehouse_root: str,
              load_date: str, prefix: str = "") -> dict[str, int]:
    """Import of all new and changed source rows, then the daily warehouse load for ``load_date``."""
    tracking = ingest.marks_before(spark, staging_root, load_date)
    ingest.incremental_import(spark, sources, tracking, staging_root, load_date, prefix=prefix, tables=TABLES,
                              compared=COMPARED)
    return Warehouse(spark, warehouse_root, landed_staging(spark, staging_root)).daily_load(load_date)
