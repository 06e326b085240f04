"""Queries over the customer and product history dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import label
from strata.functions.time import epoch_millis, millis_to_ts, year_text
from strata.operators import scd2
from strata.operators.keys import dense_keys
from strata.plans.common import Source, dimension, history, load_dates, staged, store
from strata.session import new_work_dir
from strata.specs import CUSTOMERS, DAY_MS, FIRST_LOAD, OPEN_END, PRODUCTS, DimensionSpec, dimension_schema


def _ms(ts: str) -> int:
    """'yyyy-MM-dd[ HH:mm:ss]' (zone-free) -> epoch milliseconds."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in ts else "%Y-%m-%d"
    return int((datetime.strptime(ts, fmt) - datetime(1970, 1, 1)).total_seconds() * 1000)


def _initial(spark: SparkSession, folder: str, spec: DimensionSpec, root: str | None) -> DataFrame:
    batch = staged(spark, folder, spec.staged).where(F.col("load_date") == FIRST_LOAD)
    rows = scd2.merge(None, batch, spec).select(*spec.columns).drop("load_date")
    stored = store(rows, f"{root or new_work_dir(spark, 'history')}/{spec.name}/load_date={FIRST_LOAD}")
    return stored.withColumn("load_date", F.lit(FIRST_LOAD))


def scd2_initial_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Customer history from the first full snapshot: writes chained per customer, dense keys from 1.

    It is stored under ``root`` (by default a new folder under the checkpoint
    folder), in a folder for its load date, and read back.
    """
    return _initial(spark, folder, CUSTOMERS, root)


def scd2_initial_products(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Product price history from the first full snapshot."""
    return _initial(spark, folder, PRODUCTS, root)


def _merge_through(spark: SparkSession, folder: str, spec: DimensionSpec, load: str | None,
                   root: str | None) -> DataFrame:
    """The dimension as of ``load``: the dimension before its newest batch is stored, then that batch merged into it."""
    rows = staged(spark, folder, spec.staged)
    if load is not None:
        rows = rows.where(F.col("load_date") <= load)
    target = rows.agg(F.max("load_date")).first()[0]
    if target is None:
        return spark.createDataFrame([], dimension_schema(spec))
    prev = rows.where(F.col("load_date") < target).agg(F.max("load_date")).first()[0]
    path = f"{root or new_work_dir(spark, 'history')}/{spec.name}_snapshots/snapshot="
    base = store(dimension(spark, folder, spec, prev), path + prev) if prev else None
    return store(scd2.merge(base, rows.where(F.col("load_date") == target), spec).select(*spec.columns), path + target)


def scd2_merge_customers(spark: SparkSession, folder: str, load: str | None = None, root: str | None = None) -> DataFrame:
    """Customer history after every batch up to ``load`` (default: the latest)."""
    return _merge_through(spark, folder, CUSTOMERS, load, root)


def scd2_merge_products(spark: SparkSession, folder: str, load: str | None = None, root: str | None = None) -> DataFrame:
    """Product price history after every batch up to ``load`` (default: the latest)."""
    return _merge_through(spark, folder, PRODUCTS, load, root)


def scd2_merge_customers_skip_unchanged(spark: SparkSession, folder: str, load: str | None = None) -> DataFrame:
    """Customer history up to ``load`` without the writes that changed nothing."""
    rows = staged(spark, folder, CUSTOMERS.staged)
    return scd2.build_history(rows, CUSTOMERS, load, skip_unchanged=True).select(*CUSTOMERS.columns)


def customers_as_of(spark: SparkSession, source: Source, at: str = "2024-06-30 12:00:00") -> DataFrame:
    """Each customer's version valid at instant ``at`` (zone-free)."""
    dim = dimension(spark, source, CUSTOMERS)
    return scd2.valid_at(dim, _ms(at)).select(
        "customer_id", "surrogate_key", *CUSTOMERS.attributes, "effective_date", "expiry_date")


def products_as_of(spark: SparkSession, source: Source, at: str = "2024-06-30 12:00:00") -> DataFrame:
    """Each product's name, category and list price valid at instant ``at``."""
    dim = dimension(spark, source, PRODUCTS)
    return scd2.valid_at(dim, _ms(at)).select(
        "product_id", "surrogate_key", *PRODUCTS.attributes, "effective_date", "expiry_date")


def customers_current(spark: SparkSession, source: Source) -> DataFrame:
    """One row per customer from its active version, with a normalised tier label."""
    dim = dimension(spark, source, CUSTOMERS)
    return scd2.current(dim).select(
        "customer_id", "surrogate_key", *CUSTOMERS.attributes,
        label("membership_tier").alias("membership_tier_label"), "effective_date")


def products_current(spark: SparkSession, source: Source) -> DataFrame:
    """Current catalogue: one row per product with its latest name, category label and price."""
    dim = dimension(spark, source, PRODUCTS)
    return scd2.current(dim).select("product_id", "surrogate_key", "product_name",
                                    label("category").alias("category_label"), "price", "effective_date")


def tier_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Every tier change, comparing trimmed lower-case labels null-safely."""
    ch = scd2.changes(dimension(spark, source, CUSTOMERS), CUSTOMERS, "membership_tier", label)
    return ch.select("customer_id", "changed_at", F.col("old").alias("old_tier"),
                     F.col("new").alias("new_tier"), "surrogate_key")


def address_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Every address change, compared exactly as stored and null-safely."""
    ch = scd2.changes(dimension(spark, source, CUSTOMERS), CUSTOMERS, "address")
    return ch.select("customer_id", "changed_at", F.col("old").alias("old_address"),
                     F.col("new").alias("new_address"))


def _price_changes(dim: DataFrame) -> DataFrame:
    ch = scd2.changes(dim, PRODUCTS, "price")
    pct = F.when(F.col("old").isNull() | F.col("new").isNull() | (F.col("old") == 0), F.lit(None)) \
           .otherwise((F.col("new") - F.col("old")).cast("double") / F.col("old").cast("double"))
    return ch.select("product_id", "changed_at", F.col("old").alias("old_price"),
                     F.col("new").alias("new_price"), pct.alias("pct_change"))


def price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Every list-price change with old price, new price and relative change."""
    return _price_changes(dimension(spark, source, PRODUCTS))


def dimension_load_diff(spark: SparkSession, source: Source, load: str | None = None) -> DataFrame:
    """Versions opened by load ``load`` and versions it closed (default: the latest load)."""
    hist = history(spark, source, CUSTOMERS)
    dates = load_dates(spark, source, through=load)
    target = dates[-1]
    prev = dates[-2] if len(dates) > 1 else None
    now = scd2.as_of_load(hist, target)
    opened = now.where(F.col("load_date") == target).withColumn("change", F.lit("opened"))
    if prev is None:
        closed = opened.limit(0)
    else:
        before = scd2.as_of_load(hist, prev).where(F.col("is_active")).select("surrogate_key")
        closed = (now.where(~F.col("is_active") & (F.col("load_date") <= prev))
                     .join(before, "surrogate_key", "left_semi").withColumn("change", F.lit("closed")))
    cols = ["surrogate_key", "customer_id", "change", "effective_date", "expiry_date"]
    return opened.select(*cols).unionByName(closed.select(*cols))


def tier_migration_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Tier moves per year: number of moves and distinct customers per (old, new) pair."""
    ch = tier_changes(spark, source)
    return (ch.groupBy(year_text("changed_at").alias("change_year"), "old_tier", "new_tier")
              .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("customer_id").alias("customers")))


def customers_by_tier_monthly(spark: SparkSession, source: Source, first: str = "2021-06",
                              last: str = "2025-06") -> DataFrame:
    """Month-end headcount per tier label, taken from the history.

    Each version is expanded only over the month ends it covers (a range
    join written as a bounded ``sequence``), then counted per month and tier.
    """
    dim = dimension(spark, source, CUSTOMERS)
    fy, fm = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    first_idx, last_idx = fy * 12 + fm - 1, ly * 12 + lm - 1
    # Month m is counted at t(m) = first instant of month m + 1.  A version
    # [eff, exp) covers month m iff eff <= t(m) < exp.
    def month_index_of(ms_col):
        t = millis_to_ts(ms_col)
        return F.year(t) * 12 + F.month(t) - 1
    eff, exp = F.col("effective_date"), F.col("expiry_date")
    # smallest m with t(m) >= eff: t(m) is the start of month m+1.
    eff_idx = month_index_of(eff)
    eff_is_month_start = (F.dayofmonth(millis_to_ts(eff)) == 1) & \
        (F.pmod(eff, F.lit(DAY_MS)) == 0)
    lo = F.when(eff_is_month_start, eff_idx - 1).otherwise(eff_idx)
    # largest m with t(m) < exp
    exp_c = F.least(exp, F.lit(OPEN_END))
    exp_idx = month_index_of(exp_c)
    exp_is_month_start = (F.dayofmonth(millis_to_ts(exp_c)) == 1) & \
        (F.pmod(exp_c, F.lit(DAY_MS)) == 0)
    hi = F.when(exp_is_month_start, exp_idx - 2).otherwise(exp_idx - 1)
    lo_c = F.greatest(lo, F.lit(first_idx))
    hi_c = F.least(hi, F.lit(last_idx))
    v = dim.select("customer_id", label("membership_tier").alias("tier"), lo_c.alias("lo"), hi_c.alias("hi"))
    months = v.where(F.col("lo") <= F.col("hi")).select(
        "customer_id", "tier", F.explode(F.sequence("lo", "hi")).alias("m"))
    month = F.concat(F.lpad(F.floor(F.col("m") / 12).cast("string"), 4, "0"), F.lit("-"),
                     F.lpad((F.pmod(F.col("m"), F.lit(12)) + 1).cast("string"), 2, "0"))
    # at most one version per customer is valid at an instant, so rows are customers
    return months.groupBy(month.alias("month"), "tier").agg(F.count(F.lit(1)).alias("customers"))


def tier_tenure(spark: SparkSession, source: Source, now: str = "2025-07-01 00:00:00") -> DataFrame:
    """Whole days each customer spent in each tier label, up to ``now``."""
    dim = dimension(spark, source, CUSTOMERS)
    dur = F.greatest(F.least(F.col("expiry_date"), F.lit(_ms(now))) - F.col("effective_date"), F.lit(0))
    return (dim.groupBy("customer_id", label("membership_tier").alias("tier"))
               .agg(F.floor(F.sum(dur) / F.lit(DAY_MS)).cast("bigint").alias("days"),
                    F.count(F.lit(1)).alias("versions")))


def dimension_partition_preview(spark: SparkSession, source: Source, load: str = FIRST_LOAD, n: int = 10) -> DataFrame:
    """The first ``n`` customer versions written by load ``load``, by surrogate key."""
    dim = dimension(spark, source, CUSTOMERS)
    return dim.where(F.col("load_date") == load).orderBy("surrogate_key").limit(n)


def scd2_violations(spark: SparkSession, source: Source, dim: DataFrame | None = None) -> DataFrame:
    """Broken version chains in a customer dimension (empty for a well-formed one)."""
    from strata.operators.audits import scd2_violations as audit
    d = dim if dim is not None else dimension(spark, source, CUSTOMERS)
    return audit(d, CUSTOMERS)


def source_snapshot_as_of(spark: SparkSession, source: Source, load: str | None = None) -> DataFrame:
    """The customers source table as it stood when load ``load`` ran (default: the latest)."""
    rows = staged(spark, source, "staged_customers")
    if load is not None:
        rows = rows.where(F.col("load_date") <= load)
    rows = rows.where(F.col("last_updated").isNotNull())
    best = (rows.groupBy("customer_id")
                .agg(F.max(F.struct("last_updated", *CUSTOMERS.attributes)).alias("_b")))
    picked = best.select("customer_id", *[F.col(f"_b.{c}").alias(c) for c in ("last_updated", *CUSTOMERS.attributes)])
    # earliest batch holding exactly the winning row
    first = rows.groupBy("customer_id", "last_updated", *CUSTOMERS.attributes).agg(
        F.min("load_date").alias("source_load_date"))
    keys = ["customer_id", "last_updated", *CUSTOMERS.attributes]
    cond = [picked[k].eqNullSafe(first[k]) for k in keys]
    out = picked.join(first, cond).select(*[picked[k] for k in keys], first["source_load_date"])
    return out.select("customer_id", *CUSTOMERS.attributes, epoch_millis("last_updated").alias("last_updated"),
                      "source_load_date")


def apply_customer_patches(spark: SparkSession, source: Source, base_load: str = "2025-01-01",
                           patch_load: str = "2025-01-02") -> DataFrame:
    """Patch address and tier of the snapshot at ``base_load`` with batch ``patch_load``.

    A null field in a patch means unchanged; patched rows take the patch's
    update time.  Patches for customers missing from the base are ignored.
    """
    base = source_snapshot_as_of(spark, source, base_load)
    rows = staged(spark, source, "staged_customers").where(
        (F.col("load_date") == patch_load) & F.col("last_updated").isNotNull())
    patch = (rows.groupBy(F.col("customer_id").alias("_pk"))
                 .agg(F.max(F.struct("last_updated", *CUSTOMERS.attributes)).alias("_p")))
    j = base.join(patch, F.col("customer_id") == F.col("_pk"), "left")
    has = F.col("_pk").isNotNull()
    return j.select(
        "customer_id", "first_name", "last_name", "email",
        F.when(has, F.coalesce(F.col("_p.address"), F.col("address"))).otherwise(F.col("address")).alias("address"),
        F.when(has, F.coalesce(F.col("_p.membership_tier"), F.col("membership_tier")))
         .otherwise(F.col("membership_tier")).alias("membership_tier"),
        F.when(has, epoch_millis(F.col("_p.last_updated"))).otherwise(F.col("last_updated")).alias("last_updated"))


def assign_surrogate_keys(spark: SparkSession, source: Source, after: int = 0) -> DataFrame:
    """Dense keys after ``after`` over all staged product rows, independent of partitioning."""
    rows = staged(spark, source, "staged_products")
    order = ["load_date", "product_id", "last_updated", "product_name", "category", "price"]
    return dense_keys(rows, order, after=after).select(
        "surrogate_key", "product_id", "product_name", "category", "price", "last_updated", "load_date")


def sample_change_keys(spark: SparkSession, source: Source, n: int | None = None, seed: int = 42) -> DataFrame:
    """Exactly min(n, population) distinct customers, repeatable for a seed.

    Each id gets a pseudo-random rank from a hash of (seed, id); the n lowest
    ranks win.  Ranks are numbered with the distributed dense-key operator
    and cut at n, so a large sample never passes through a single task.
    """
    ids = staged(spark, source, "staged_customers").select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct()
    if n is None:
        n = ids.count() * 5 // 100
    ranked = ids.withColumn("_r", F.xxhash64(F.lit(seed), F.col("customer_id")))
    numbered = dense_keys(ranked, ["_r", "customer_id"], name="_pos")
    return numbered.where(F.col("_pos") <= int(n)).select("customer_id")


def continue_id_sequence(spark: SparkSession, source: Source, load: str = "2025-01-02") -> DataFrame:
    """Give batch ``load``'s distinct headers new ids after the largest earlier order id (5000 if none)."""
    headers = staged(spark, source, "staged_orders")
    top = headers.where(F.col("load_date") < load).agg(F.max("order_id")).first()[0]
    start = 5000 if top is None else int(top)
    # distinct headers with their ids removed: equal contents are interchangeable
    new = (headers.where(F.col("load_date") == load)
                  .select("order_id", "customer_id", "order_date", "total_amount").distinct()
                  .select("customer_id", epoch_millis("order_date").alias("order_date"), "total_amount"))
    return dense_keys(new, ["order_date", "customer_id", "total_amount"], after=start,
                      name="new_order_id").select("new_order_id", "customer_id", "order_date", "total_amount")


def dimension_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Per dimension and load: versions opened, keys seen for the first time, versions closed.

    A version is closed by the load that created its successor, which the
    history records as ``next_load_date``; the counts show how much each
    daily batch changed each dimension.
    """
    parts = []
    for spec, entity in ((CUSTOMERS, "customer"), (PRODUCTS, "product")):
        hist = history(spark, source, spec)
        opened = hist.groupBy("load_date").agg(F.count(F.lit(1)).alias("versions_opened"))
        first = (hist.groupBy(spec.key).agg(F.min("load_date").alias("load_date"))
                     .groupBy("load_date").agg(F.count(F.lit(1)).alias("keys_first_seen")))
        closed = (hist.where(F.col("next_load_date").isNotNull())
                      .groupBy(F.col("next_load_date").alias("load_date"))
                      .agg(F.count(F.lit(1)).alias("versions_closed")))
        j = opened.join(first, "load_date", "full").join(closed, "load_date", "full")
        parts.append(j.select(F.lit(entity).alias("entity"), "load_date",
                              *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("versions_opened", "keys_first_seen", "versions_closed")]))
    return parts[0].unionByName(parts[1])
