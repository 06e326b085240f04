"""Warehouse jobs as queries over a folder of staged tables.

Each job stores its tables under ``root`` (by default a fresh folder under the
session's checkpoint directory, which on a cluster is shared storage) and
returns fact rows read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.common import load_dates, staged
from strata.plans.warehouse import STAGED_NAMES, LoadStopped, Warehouse
from strata.session import new_work_dir
from strata.specs import CUSTOMERS, FIRST_LOAD, PRODUCTS


def open_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    frames = {n: staged(spark, folder, n) for n in STAGED_NAMES}
    return Warehouse(spark, root or new_work_dir(spark, "warehouse"), frames)


def _previous(dates: list[str], load: str) -> str | None:
    earlier = [d for d in dates if d < load]
    return earlier[-1] if earlier else None


def initial_warehouse_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build both dimensions and the fact from the first snapshot batch; return its fact rows."""
    wh = open_warehouse(spark, folder, root)
    wh.initial_load(FIRST_LOAD)
    return wh.fact().where(F.col("load_date") == FIRST_LOAD)


def daily_warehouse_load(spark: SparkSession, folder: str, load: str | None = None,
                         root: str | None = None) -> DataFrame:
    """Bring a warehouse up to the load before ``load``, run the daily load, return its fact rows."""
    wh = open_warehouse(spark, folder, root)
    dates = load_dates(spark, folder)
    target = load or dates[-1]
    prev = _previous(dates, target)
    if prev is not None and wh.last_completed() is None:
        wh.backfill(prev)
    wh.daily_load(target)
    return wh.fact().where(F.col("load_date") == target)


def rerun_daily_load(spark: SparkSession, folder: str, load: str | None = None, stop_after: str = "dim_products",
                     root: str | None = None) -> DataFrame:
    """Run load ``load``, stop it after one of its writes, run it again; return its fact rows."""
    wh = open_warehouse(spark, folder, root)
    dates = load_dates(spark, folder)
    target = load or dates[-1]
    prev = _previous(dates, target)
    if prev is not None and wh.last_completed() is None:
        wh.backfill(prev)
    try:
        wh.daily_load(target, stop_after=stop_after)
    except LoadStopped:
        pass
    wh.daily_load(target)
    return wh.fact().where(F.col("load_date") == target)


def full_history_backfill(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild the warehouse from every staged batch; return the complete fact."""
    wh = open_warehouse(spark, folder, root)
    wh.backfill(load_dates(spark, folder)[-1])
    return wh.fact()


def catch_up_missed_loads(spark: SparkSession, folder: str, after: str | None = None, through: str | None = None,
                          root: str | None = None) -> DataFrame:
    """With the warehouse complete up to ``after``, process every later load up to ``through`` in order.

    Defaults: ``through`` is the newest load and ``after`` the fourth newest.
    Returns the fact rows of the processed loads.
    """
    wh = open_warehouse(spark, folder, root)
    dates = load_dates(spark, folder)
    b = through or dates[-1]
    a = after or (dates[-4] if len(dates) >= 4 else dates[0])
    wh.backfill(a)
    wh.catch_up(b)
    return wh.fact().where((F.col("load_date") > a) & (F.col("load_date") <= b))


def recover_unmatched_lines(spark: SparkSession, folder: str, load: str | None = None, root: str | None = None) -> DataFrame:
    """Try the lines that loads up to ``load`` (default: the newest) dropped once more; return those that are now in the fact.

    Each row has its own load's date and the reason for which that load dropped it.
    """
    wh = open_warehouse(spark, folder, root)
    target = load or load_dates(spark, folder)[-1]
    if wh.last_completed() != target:
        wh.backfill(target)
    wh.recover()
    return wh.recovered()


def withdraw_load(spark: SparkSession, folder: str, load: str = "2025-06-01", root: str | None = None) -> DataFrame:
    """Take the batch ``load`` back out of a fully loaded warehouse; return the fact with the start of each row's versions."""
    wh = open_warehouse(spark, folder, root)
    if wh.last_completed() is None:
        wh.backfill(load_dates(spark, folder)[-1])
    wh.withdraw(load)
    rows = wh.fact()
    for spec, short in ((CUSTOMERS, "customer"), (PRODUCTS, "product")):
        starts = wh.dimension(spec).select(F.col("surrogate_key").alias(f"{short}_surrogate_key"), spec.key,
                                           F.col("effective_date").alias(f"{short}_from"))
        rows = rows.join(starts, f"{short}_surrogate_key")
    return rows.select("order_id", "customer_id", "customer_from", "product_id", "product_from", "order_date",
                       "quantity", "unit_price", "total_amount", "order_year", "load_date")


def publish_warehouse_tables(spark: SparkSession, folder: str, root: str | None = None,
                             prefix: str = "") -> DataFrame:
    """Load every batch, name the tables in the catalog and count their rows by name."""
    wh = open_warehouse(spark, folder, root)
    wh.backfill(load_dates(spark, folder)[-1])
    counts = []
    for name in wh.publish(prefix):
        rows = spark.table(name)
        active = F.count(F.when(F.col("is_active"), 1)) if "is_active" in rows.columns else F.lit(None).cast("bigint")
        counts.append(rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"), active.alias("active_rows"))
                          .select(F.lit(name.removeprefix(prefix)).alias("table_name"), "load_date", "rows", "active_rows"))
    return reduce(DataFrame.unionByName, counts)
