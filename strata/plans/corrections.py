"""Corrections of the history: deletions at the source, erased customers and late writes.

Each query stores the corrected tables under ``root`` (by default a fresh
folder under the session's checkpoint directory) and returns rows read back
from there; staged tables and earlier snapshots are only read.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import revenue_sum
from strata.functions.text import label
from strata.functions.time import as_millis, month_text, year_text
from strata.operators import facts, scd2
from strata.plans.common import dimension, history, staged, store
from strata.session import new_work_dir
from strata.specs import CUSTOMERS, FACT_COLUMNS, PRODUCTS, REVENUE

PERSONAL = ("first_name", "last_name", "email", "address")


def apply_source_deletions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Both dimensions with the versions closed during which their customer or product was deleted at the source."""
    root, out = root or new_work_dir(spark, "deletions"), []
    for entity, spec, log in (("customer", CUSTOMERS, "staged_customer_deletes"),
                              ("product", PRODUCTS, "staged_product_deletes")):
        closed = scd2.close_deleted(dimension(spark, folder, spec), staged(spark, folder, log), spec)
        out.append(store(closed, f"{root}/{spec.name}").select(
            F.lit(entity).alias("entity"), "surrogate_key", F.col(spec.key).alias("key_id"), "effective_date",
            "expiry_date", "is_active", "closed_by_deletion"))
    return out[0].unionByName(out[1])


def deleted_for_good(writes: DataFrame, deletions: DataFrame) -> DataFrame:
    """Ids of customers deleted after their last write."""
    wrote = scd2.newest_writes(writes, CUSTOMERS)
    gone = deletions.groupBy("customer_id").agg(F.max(as_millis(deletions, "deleted_at")).alias("_gone"))
    return wrote.join(gone, "customer_id").where(
        F.col("_gone").isNotNull() & (F.col("_bmax").isNull() | (F.col("_gone") > F.col("_bmax")))).select("customer_id")


def erase(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Clear the personal columns of ``customers`` in any table that has them; adds erased."""
    found = rows.join(customers.withColumn("erased", F.lit(True)), "customer_id", "left")
    return found.select(*[F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else c
                          for c in rows.columns], F.coalesce("erased", F.lit(False)).alias("erased"))


def erase_deleted_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The customer history without personal data of customers who were deleted and not written again.

    Tier, keys and dates stay, so sales by tier don't change.  The staged
    batches are stored without that data too; once both tables have replaced
    the old ones, the old ones can go.
    """
    root = root or new_work_dir(spark, "erasure")
    writes = staged(spark, folder, CUSTOMERS.staged)
    gone = deleted_for_good(writes, staged(spark, folder, "staged_customer_deletes"))
    store(erase(writes, gone).drop("erased"), f"{root}/{CUSTOMERS.staged}", "load_date")
    return store(erase(dimension(spark, folder, CUSTOMERS), gone), f"{root}/{CUSTOMERS.name}")


def lines_in_both_histories(spark: SparkSession, folder: str, corrected: dict[str, DataFrame], carry: dict[str, dict[str, str]],
                            newest_header: bool = False) -> DataFrame:
    """Each line with a header, with the versions valid then as loaded (c_, p_) and in the ``corrected`` histories (new_c_, new_p_).

    ``own_header`` tells that the header is the one seen at the line's own load.
    With ``newest_header`` the order's newest header counts too; a line for which it is
    another one comes twice.  ``carry`` names the attributes to bring along, by dimension.
    """
    raw_lines, raw_headers = staged(spark, folder, "staged_order_details"), staged(spark, folder, "staged_orders")
    headers, newest = facts.header_spans(raw_headers).withColumnRenamed("order_id", "_order"), F.col("span_to").isNull()
    own = (F.col("span_from") <= F.col("load_date")) & (newest | (F.col("load_date") < F.col("span_to")))
    rows = facts.distinct_lines(raw_lines).join(headers, (F.col("order_id") == F.col("_order")) & (own | newest if newest_header else own))
    rows = rows.withColumns({"own_header": own, "newest_header": newest}).drop("_order", "span_from", "span_to")
    hot = facts.hot_inputs(raw_lines, raw_headers)
    for spec, short in ((PRODUCTS, "p_"), (CUSTOMERS, "c_")):
        names = carry.get(spec.name, {})
        histories = [(facts.version_lookup(versions, spec.key, prefix, {c: prefix + name for c, name in names.items()}), prefix, as_of_load)
                     for versions, prefix, as_of_load in ((history(spark, folder, spec, attributes=tuple(names)), short, True),
                                                          (corrected[spec.name], f"new_{short}", False))]
        rows = facts.join_histories(rows, histories, spec.key, hot[spec.key])
    return rows


def restate_late_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Lines that get other versions once late writes count from their true time.

    Stores both corrected dimensions, the fact bound to them, and these lines.
    """
    root = root or new_work_dir(spark, "restated")
    corrected = {spec.name: store(scd2.by_write_time(staged(spark, folder, spec.staged), spec), f"{root}/{spec.name}")
                 for spec in (CUSTOMERS, PRODUCTS)}
    lines = lines_in_both_histories(spark, folder, corrected, {})
    columns = ["order_id", "product_id", "quantity", "unit_price", "load_date", "order_date"]
    times = {"c_eff": "customer_from", "new_c_eff": "new_customer_from", "p_eff": "product_from", "new_p_eff": "new_product_from"}
    # both tables come from one pass over the lines; a lost block is recomputed
    bound = lines.select(*columns, "total_amount", "new_c_sk", "new_p_sk", *times).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fact = bound.where("new_c_sk IS NOT NULL AND new_p_sk IS NOT NULL").select(
            "*", F.col("new_c_sk").alias("customer_surrogate_key"), F.col("new_p_sk").alias("product_surrogate_key"),
            year_text("order_date").alias("order_year"))
        store(fact.select(*FACT_COLUMNS), f"{root}/fact_sales", "order_year")
        moved = ~(F.col("c_eff").eqNullSafe(F.col("new_c_eff")) & F.col("p_eff").eqNullSafe(F.col("new_p_eff")))
        return store(bound.where(moved).select(*columns, *[F.col(c).alias(name) for c, name in times.items()]), f"{root}/moved_lines")
    finally:
        bound.unpersist()


def totals_in_both_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals by tier and category with state ``loaded`` or ``corrected``, from one pass over the lines."""
    carry = {CUSTOMERS.name: {"membership_tier": "tier"}, PRODUCTS.name: {"category": "category"}}
    corrected = {spec.name: scd2.by_write_time(staged(spark, folder, spec.staged), spec, tuple(carry[spec.name]))
                 for spec in (CUSTOMERS, PRODUCTS)}
    lines = lines_in_both_histories(spark, folder, corrected, carry, newest_header=True)
    sides = F.array(*[F.struct(F.lit(state).alias("state"), (F.col(header) & F.col(f"{p}c_sk").isNotNull() & F.col(f"{p}p_sk").isNotNull()).alias("counts"),
                               label(f"{p}c_tier").alias("tier"), label(f"{p}p_category").alias("category"))
                      for state, header, p in (("loaded", "own_header", ""), ("corrected", "newest_header", "new_"))])
    return (lines.select("order_date", "quantity", "unit_price", F.inline(sides)).where("counts")
                 .groupBy("state", month_text("order_date").alias("order_month"), "tier", "category")
                 .agg(F.count(F.lit(1)).alias("lines"), revenue_sum().alias("revenue")))


def restate_sales_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Monthly totals by tier and category as loaded, and once dropped lines and late writes count.

    Each line gets the newest header of its order and the versions of the
    corrected history.  The totals are stored as loaded first, then beside them as corrected.
    """
    root = root or new_work_dir(spark, "totals")
    totals = totals_in_both_histories(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded, corrected = (store(totals.where(F.col("state") == state).drop("state"), f"{root}/sales_totals/state={state}")
                             for state in ("loaded", "corrected"))
    finally:
        totals.unpersist()
    both = reduce(DataFrame.unionByName, [
        rows.select("order_month", "tier", "category", *[(F.col(c) if own == side else F.lit(0)).alias(f"{c}_{side}")
                                                         for c in ("lines", "revenue") for side in ("loaded", "corrected")])
        for own, rows in (("loaded", loaded), ("corrected", corrected))])
    return both.groupBy("order_month", "tier", "category").agg(
        *[F.sum(f"lines_{side}").alias(f"lines_{side}") for side in ("loaded", "corrected")],
        *[F.sum(f"revenue_{side}").cast(REVENUE).alias(f"revenue_{side}") for side in ("loaded", "corrected")])
