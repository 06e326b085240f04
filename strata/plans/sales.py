"""Sales analyses over the bound fact.

The fact is built once per query by ``common.sales``: each line already
carries the customer version's id and tier and the product version's id,
category and list price, so analyses group directly instead of joining the
fact back to the dimensions by surrogate key.  From a loaded warehouse, the
stored fact is read with the attributes of its versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.money import line_amount, revenue_sum, units_sum
from strata.functions.text import label
from strata.functions.time import millis_to_ts, month_text
from strata.operators import facts, scd2
from strata.operators.topk import top_k_per_group
from strata.plans.common import TIER, Source, bound_lines, dimension, history, latest_load, sales, staged, store
from strata.plans.warehouse import Warehouse
from strata.session import new_work_dir
from strata.specs import CUSTOMERS, DAY_MS, FACT_COLUMNS, FIRST_LOAD, PRODUCTS, REVENUE


def _store_load(spark: SparkSession, folder: str, load: str, root: str | None) -> DataFrame:
    rows = bound_lines(spark, folder, only_load=load).select(*FACT_COLUMNS).drop("load_date")
    stored = store(rows, f"{root or new_work_dir(spark, 'sales')}/fact_sales/load_date={load}", "order_year")
    return stored.withColumn("load_date", F.lit(load)).select(*FACT_COLUMNS)


def fact_sales_initial(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fact rows of the first full snapshot, bound to the initial versions.

    They are stored under ``root`` (by default a new folder under the checkpoint
    folder), in place of earlier rows of the same load, and read back.
    """
    return _store_load(spark, folder, FIRST_LOAD, root)


def fact_sales_incremental(spark: SparkSession, folder: str, load: str | None = None, root: str | None = None) -> DataFrame:
    """Fact rows of one load (default: the newest): its new lines bound to the versions valid at order time; stored too."""
    return _store_load(spark, folder, load or latest_load(spark, folder), root)


def _tier(c="membership_tier"):
    return label(c)


def sales_by_tier_at_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue, units and lines per order year by the tier held when ordering."""
    f = sales(spark, source)
    return (f.groupBy("order_year", _tier().alias("tier"))
             .agg(revenue_sum().alias("revenue"), units_sum().alias("units"),
                  F.count(F.lit(1)).alias("lines")))


def _current_tiers(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_active")).select(
        F.col("customer_id").alias("_cid"), _tier().alias("tier_now"))


def sales_with_tier_now(spark: SparkSession, source: Source) -> DataFrame:
    """All sales with the tier at sale and now.

    Both come from one join of the lines with the versions, to which the tier of
    the customer's active version is added before.
    """
    customers = history(spark, source, CUSTOMERS, attributes=TIER)
    if isinstance(source, Warehouse):
        return with_tier_now(sales(spark, source), customers)
    return sales(spark, source, customers=with_tier_now(customers, customers))


def with_tier_now(f: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the tier that each fact row's customer has in its active version."""
    return f.join(_current_tiers(customers), F.col("customer_id") == F.col("_cid"), "left").drop("_cid")


def sales_by_tier_current(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue per order year by each customer's current tier."""
    f = sales_with_tier_now(spark, source)
    return (f.groupBy("order_year", F.col("tier_now").alias("tier"))
             .agg(revenue_sum().alias("revenue"), units_sum().alias("units"),
                  F.count(F.lit(1)).alias("lines")))


def sales_by_category_at_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue and units per order year by the category in force at order time."""
    f = sales(spark, source)
    return (f.groupBy("order_year", label("category").alias("category"))
             .agg(revenue_sum().alias("revenue"), units_sum().alias("units"),
                  F.count(F.lit(1)).alias("lines")))


def sales_by_price_version(spark: SparkSession, source: Source) -> DataFrame:
    """Units and revenue sold under each product version (each list price)."""
    products = history(spark, source, PRODUCTS)
    f = sales(spark, source, products=products)
    per = (f.groupBy("product_surrogate_key")
            .agg(units_sum().alias("units"), revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("lines")))
    dim = products.select(
        F.col("surrogate_key").alias("product_surrogate_key"), "product_id", "price",
        "effective_date", "expiry_date")
    return per.join(dim, "product_surrogate_key").select(
        "product_surrogate_key", "product_id", "price", "effective_date", "expiry_date",
        "units", "revenue", "lines")


def tier_attribution_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue per year by tier at sale crossed with current tier."""
    f = sales_with_tier_now(spark, source)
    return (f.groupBy("order_year", _tier().alias("tier_at_sale"), "tier_now")
             .agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("lines")))


def export_sales_flat(spark: SparkSession, source: Source, path: str | None = None) -> DataFrame:
    """Every fact row with its customer and product attributes at sale and the customer's tier now.

    Stored under ``path`` in a folder per order year, for dashboards.
    """
    f = sales_with_tier_now(spark, source)
    flat = f.select("order_id", millis_to_ts("order_date").alias("ordered_at"), "customer_id",
                    _tier().alias("tier_at_sale"), "tier_now", "product_id", "product_name",
                    label("category").alias("category"), "list_price", "quantity", "unit_price",
                    line_amount().cast("decimal(21,2)").alias("amount"), "order_year", "load_date")
    return store(flat, path or new_work_dir(spark, "sales-export"), "order_year").select(*flat.columns)


def _near(events: DataFrame, rows: DataFrame, key: str, span_ms: int) -> DataFrame:
    """Pair each event (key, changed_at) with the key's rows within ``span_ms`` of it.

    Rows are bucketed by ``order_date // span_ms``; an event looks only at the
    (at most three) buckets its window touches, so a key with a long history
    never pairs every event with every row.
    """
    c = F.col("changed_at")
    ev = events.withColumn("_b", F.explode(F.sequence(F.floor((c - span_ms) / span_ms).cast("bigint"),
                                                      F.floor((c + span_ms - 1) / span_ms).cast("bigint"))))
    rs = rows.withColumn("_rb", F.floor(F.col("order_date") / span_ms).cast("bigint"))
    cond = ((F.col(key) == F.col("_k")) & (F.col("_b") == F.col("_rb"))
            & (F.col("order_date") >= c - span_ms) & (F.col("order_date") < c + span_ms))
    return ev.join(rs, cond, "left").drop("_b", "_rb")


def revenue_around_tier_change(spark: SparkSession, source: Source, days: int = 90) -> DataFrame:
    """Each tier change with the customer's revenue and orders ``days`` days before and after it."""
    span = days * DAY_MS
    customers = history(spark, source, CUSTOMERS, attributes=TIER)
    ch = scd2.changes(customers, CUSTOMERS, "membership_tier", label).select(
        "customer_id", "changed_at", F.col("old").alias("old_tier"), F.col("new").alias("new_tier"))
    # one row per (customer, order): revenue of the order's fact lines
    # only customers whose tier changed count, so the lines of others end at the lookup of their version
    changed = customers.join(ch.select("customer_id").distinct(), "customer_id", "left_semi")
    per_order = (sales(spark, source, customers=changed)
                 .groupBy(F.col("customer_id").alias("_k"), "order_id", "order_date")
                 .agg(F.sum(F.coalesce(line_amount(), F.lit(0))).alias("_rev")))
    j = _near(ch, per_order, "customer_id", span)
    c = F.col("changed_at")
    before = F.col("order_date") < c
    after = F.col("order_date") >= c
    return (j.groupBy("customer_id", "changed_at", "old_tier", "new_tier")
             .agg(F.coalesce(F.sum(F.when(before, F.col("_rev"))), F.lit(0)).cast(REVENUE).alias("revenue_before"),
                  F.coalesce(F.sum(F.when(after, F.col("_rev"))), F.lit(0)).cast(REVENUE).alias("revenue_after"),
                  F.countDistinct(F.when(before, F.col("order_id"))).alias("orders_before"),
                  F.countDistinct(F.when(after, F.col("order_id"))).alias("orders_after")))


def price_change_units_effect(spark: SparkSession, source: Source, days: int = 30) -> DataFrame:
    """Each list-price change with units of that product sold ``days`` days before and after."""
    from strata.plans.dimensions import _price_changes
    span = days * DAY_MS
    products = history(spark, source, PRODUCTS)
    ch = _price_changes(products)
    # roll lines up per (product, order time) before the range join
    per_time = (sales(spark, source, products=products).groupBy(F.col("product_id").alias("_k"), "order_date")
                .agg(F.sum(F.col("quantity").cast("bigint")).alias("_u")))
    j = _near(ch, per_time, "product_id", span)
    c = F.col("changed_at")
    return (j.groupBy("product_id", "changed_at", "old_price", "new_price")
             .agg(F.coalesce(F.sum(F.when(F.col("order_date") < c, F.col("_u"))), F.lit(0)).cast("bigint").alias("units_before"),
                  F.coalesce(F.sum(F.when(F.col("order_date") >= c, F.col("_u"))), F.lit(0)).cast("bigint").alias("units_after")))


def monthly_revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly revenue, orders and units per category label at time of sale."""
    f = sales(spark, source)
    return (f.groupBy(month_text("order_date").alias("month"), label("category").alias("category"))
             .agg(revenue_sum().alias("revenue"), F.countDistinct("order_id").alias("orders"),
                  units_sum().alias("units")))


def top_products_by_revenue(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by revenue in each order year, with current names."""
    products = history(spark, source, PRODUCTS)
    f = sales(spark, source, products=products)
    per = f.groupBy("order_year", "product_id").agg(revenue_sum().alias("revenue"))
    top = top_k_per_group(per, ["order_year"], [F.col("revenue").desc(), F.col("product_id").asc()], n,
                          spread_by="product_id")
    names = products.where(F.col("is_active")).select(
        F.col("product_id").alias("_pid"), "product_name")
    return (top.join(names, F.col("product_id") == F.col("_pid"), "left")
               .select("order_year", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "revenue"))


def top_customers_by_revenue(spark: SparkSession, source: Source, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest lifetime revenue, with their current tier."""
    customers = history(spark, source, CUSTOMERS, attributes=TIER)
    f = sales(spark, source, customers=customers)
    per = f.groupBy("customer_id").agg(revenue_sum().alias("revenue"), F.countDistinct("order_id").alias("orders"))
    top = per.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())).cast("int"))
    tiers = _current_tiers(customers)
    return (ranked.join(tiers, F.col("customer_id") == F.col("_cid"), "left")
                  .select("rank", "customer_id", F.col("tier_now").alias("tier"), "revenue", "orders"))


def _order_revenue(f: DataFrame) -> DataFrame:
    """Revenue per (order_year, tier at sale, order)."""
    return (f.groupBy("order_year", _tier().alias("tier"), "order_id")
             .agg(F.sum(F.coalesce(line_amount(), F.lit(0))).cast(REVENUE).alias("order_revenue")))


def average_order_value_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Orders, revenue and average order value per year by the tier held at order time."""
    o = _order_revenue(sales(spark, source))
    return (o.groupBy("order_year", "tier")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_revenue").cast(REVENUE).alias("revenue"))
             .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders")))


def fact_year_preview(spark: SparkSession, source: Source, year: str = "2024", n: int = 10) -> DataFrame:
    """The first ``n`` fact rows of one order year, in a stated total order."""
    f = facts.fact_columns(sales(spark, source)).where(F.col("order_year") == year)
    order = [F.col(c).asc_nulls_first() for c in
             ("order_id", "product_surrogate_key", "customer_surrogate_key", "quantity", "unit_price", "load_date")]
    return f.orderBy(*order).limit(n)


def fact_partition_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Rows and revenue of each (order_year, load_date) fact partition."""
    f = sales(spark, source)
    return f.groupBy("order_year", "load_date").agg(F.count(F.lit(1)).alias("rows"), revenue_sum().alias("revenue"))


def products_never_sold(spark: SparkSession, source: Source) -> DataFrame:
    """Current products that no fact row ever sold, with the start of their first version."""
    dim = history(spark, source, PRODUCTS)
    cur = dim.where(F.col("is_active")).select("product_id", "product_name",
                                               label("category").alias("category_label"), "price")
    first = dim.groupBy("product_id").agg(F.min("effective_date").alias("first_seen"))
    sold = sales(spark, source, products=dim).select("product_id").distinct()
    return cur.join(sold, "product_id", "left_anti").join(first, "product_id").select(
        "product_id", "product_name", "category_label", "price", "first_seen")


def dormant_customers_by_tier(spark: SparkSession, source: Source, now: str = "2025-07-01 00:00:00",
                              days: int = 180) -> DataFrame:
    """Per current tier label: customers, those without an order in ``days`` days, and those never ordering."""
    from strata.plans.dimensions import _ms
    now_ms = _ms(now)
    customers = history(spark, source, CUSTOMERS, attributes=TIER)
    last = (sales(spark, source, customers=customers).where(F.col("order_date") <= now_ms)
            .groupBy(F.col("customer_id").alias("_cid")).agg(F.max("order_date").alias("last_order")))
    cur = customers.where(F.col("is_active")).select(
        "customer_id", _tier().alias("tier"))
    j = cur.join(last, F.col("customer_id") == F.col("_cid"), "left")
    never = F.col("last_order").isNull()
    dormant = never | (F.col("last_order") < F.lit(now_ms - days * DAY_MS))
    return j.groupBy("tier").agg(F.count(F.lit(1)).alias("customers"),
                                 F.count(F.when(dormant, 1)).alias("dormant"),
                                 F.count(F.when(never, 1)).alias("never_ordered"))


def customer_lifetime_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Per customer: first and last order, orders, revenue, tier at first order and tier now."""
    customers = history(spark, source, CUSTOMERS, attributes=TIER)
    f = sales(spark, source, customers=customers)
    first_key = F.struct(F.col("order_date"), F.col("order_id"), F.col("customer_surrogate_key"),
                         _tier().alias("t"))
    per = f.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.countDistinct("order_id").alias("orders"), revenue_sum().alias("revenue"),
        F.min(first_key).alias("_first"))
    tiers = _current_tiers(customers)
    return (per.join(tiers, F.col("customer_id") == F.col("_cid"), "left")
               .select("customer_id", "first_order", "last_order", "orders", "revenue",
                       F.col("_first.t").alias("first_tier"), "tier_now"))


def category_mix_by_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Share of each (year, tier)'s revenue spent in each category, both at time of sale."""
    f = sales(spark, source)
    per = f.groupBy("order_year", _tier().alias("tier"), label("category").alias("category")) \
           .agg(revenue_sum().alias("revenue"))
    tot = per.groupBy(F.col("order_year").alias("_y"), F.col("tier").alias("_t")) \
             .agg(F.sum("revenue").alias("_total"))
    j = per.join(tot, (F.col("order_year") == F.col("_y")) & F.col("tier").eqNullSafe(F.col("_t")))
    share = F.when(F.col("_total") == 0, F.lit(None)).otherwise(
        F.col("revenue").cast("double") / F.col("_total").cast("double"))
    return j.select("order_year", "tier", "category", "revenue", share.alias("share"))


def customer_version_at_order(spark: SparkSession, source: Source) -> DataFrame:
    """For every order, the customer version valid when it was placed (null when none)."""
    heads = facts.latest_headers(staged(spark, source, "staged_orders"))
    cv = facts.version_lookup(dimension(spark, source, CUSTOMERS), "customer_id", "c_",
                              {"membership_tier": "membership_tier"})
    cond = ((F.col("customer_id") == F.col("c_key")) & (F.col("c_eff") <= F.col("order_date"))
            & (F.col("order_date") < F.col("c_exp")))
    return heads.join(cv, cond, "left").select("order_id", "customer_id", "order_date",
                                                F.col("c_sk").alias("surrogate_key"), "membership_tier")


def fact_sales_current_only(spark: SparkSession, source: Source) -> DataFrame:
    """Lines bound only to currently active versions (the stricter lookup), for comparison."""
    lines = facts.distinct_lines(staged(spark, source, "staged_order_details"))
    spans = facts.header_spans(staged(spark, source, "staged_orders"))
    cust = dimension(spark, source, CUSTOMERS).where(F.col("is_active"))
    prod = dimension(spark, source, PRODUCTS).where(F.col("is_active"))
    return facts.fact_columns(facts.bind_lines(lines, spans, cust, prod, as_of_load=False))


def line_price_vs_list(spark: SparkSession, source: Source) -> DataFrame:
    """Each line with its product's list price at order time and the discount given."""
    lines = (staged(spark, source, "staged_order_details")
             .where(F.col("order_id").isNotNull())
             .select("order_id", "product_id", "quantity", "unit_price").distinct())
    heads = facts.latest_headers(staged(spark, source, "staged_orders")).select(
        F.col("order_id").alias("_oid"), "order_date")
    pv = facts.version_lookup(dimension(spark, source, PRODUCTS), "product_id", "p_", {"price": "list_price"})
    x = lines.join(heads, F.col("order_id") == F.col("_oid"))
    cond = ((F.col("product_id") == F.col("p_key")) & (F.col("p_eff") <= F.col("order_date"))
            & (F.col("order_date") < F.col("p_exp")))
    x = x.join(pv, cond, "left")
    return x.select("order_id", "product_id", "quantity", "unit_price", "list_price",
                    (F.col("list_price") - F.col("unit_price")).cast("decimal(11,2)").alias("discount"))


def approx_distinct_buyers_by_tier_month(spark: SparkSession, source: Source, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per month and tier at sale (HyperLogLog++ sketch)."""
    f = sales(spark, source)
    return (f.groupBy(month_text("order_date").alias("month"), _tier().alias("tier"))
             .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers")))


def approx_order_value_quantiles(spark: SparkSession, source: Source, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 order value per year and tier at time of order."""
    o = _order_revenue(sales(spark, source))
    q = F.percentile_approx(F.col("order_revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (o.groupBy("order_year", "tier")
             .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
             .select("order_year", "tier", "orders", F.col("_q")[0].alias("p50"),
                     F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_products_by_units(spark: SparkSession, source: Source, share: float = 0.01) -> DataFrame:
    """Products selling at least ``share`` of a year's units (positive quantities).

    Units per (year, product) are summed with map-side partial aggregation, so
    the exact per-product totals are cheap; a product qualifies when its units
    reach ``share`` of the year's total.
    """
    f = sales(spark, source).where(F.col("quantity") > 0)
    per = f.groupBy("order_year", "product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
    tot = per.groupBy(F.col("order_year").alias("_y")).agg(F.sum("units").alias("_u"))
    return (per.join(tot, F.col("order_year") == F.col("_y"))
               .where(F.col("units") >= F.col("_u") * F.lit(share))
               .select("order_year", "product_id", F.col("units").cast("double").alias("units_estimate")))


def _month(ms: Column) -> Column:
    """Months since year 0."""
    t = millis_to_ts(ms)
    return F.year(t) * 12 + F.month(t) - 1


def customer_monthly_snapshot(spark: SparkSession, source: Source, first: str = "2021-06", last: str = "2025-06",
                              path: str | None = None) -> DataFrame:
    """Every customer's tier, orders and revenue at the end of each month, also without orders; stored by month."""
    low, high = (int(m[:4]) * 12 + int(m[5:]) - 1 for m in (first, last))
    customers = history(spark, source, CUSTOMERS, attributes=TIER)
    # a version holds at a month's end if it starts no later than the next month and ends after that
    begins, ends = F.greatest(_month(F.col("effective_date") - 1), F.lit(low)), F.least(_month(F.col("expiry_date") - 1) - 1, F.lit(high))
    held = customers.select("customer_id", _tier().alias("tier"), begins.alias("a"), ends.alias("b")).where("a <= b")
    sold = (sales(spark, source, customers=customers).groupBy("customer_id", _month(F.col("order_date")).alias("m"))
            .agg(F.countDistinct("order_id").alias("orders"), revenue_sum().alias("revenue"), F.max("order_date").alias("last_order")))
    # one row per customer and month with orders; months without any are filled in last, where the customer's rows are
    so_far = Window.partitionBy("customer_id").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    totals = F.struct("m", "orders", "revenue", F.sum("revenue").over(so_far).alias("revenue_to_date"),
                      F.max("last_order").over(so_far).alias("last_order"))
    sold = sold.select("customer_id", totals.alias("totals")).groupBy("customer_id").agg(F.collect_list("totals").alias("sold"))
    rows = held.join(sold, "customer_id", "left").select("customer_id", "tier", "sold", F.explode(F.sequence("a", "b")).alias("m"))
    newest = F.array_max(F.filter("sold", lambda month: month["m"] <= F.col("m")))
    rows = rows.select("customer_id", "tier", "m", newest.alias("newest")).select(
        "customer_id", "tier", "m", *[F.when(F.col("newest.m") == F.col("m"), F.col(f"newest.{c}")).alias(c) for c in ("orders", "revenue")],
        "newest.revenue_to_date", "newest.last_order")
    month = F.concat_ws("-", F.floor(F.col("m") / 12).cast("string"), F.lpad((F.col("m") % 12 + 1).cast("string"), 2, "0"))
    none = F.lit(0)
    result = rows.select(month.alias("month"), "customer_id", "tier", F.coalesce("orders", none).alias("orders"),
                         F.coalesce("revenue", none).cast(REVENUE).alias("revenue"),
                         F.coalesce("revenue_to_date", none).cast(REVENUE).alias("revenue_to_date"), "last_order")
    return store(result, path or new_work_dir(spark, "monthly-customers"), "month").select(*result.columns)


def sales_report(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Revenue, units and lines per order year by tier at sale, tier now and category at sale.

    Reads the published tables ``dim_customers``, ``dim_products`` and ``fact_sales`` by name, in one pass over the fact.
    """
    customers, products, fact = (spark.table(prefix + name) for name in (CUSTOMERS.name, PRODUCTS.name, "fact_sales"))
    tiers = customers.select(F.col("surrogate_key").alias("customer_surrogate_key"), "customer_id", _tier().alias("at_sale"))
    kinds = products.select(F.col("surrogate_key").alias("product_surrogate_key"), label("category").alias("kind"))
    rows = with_tier_now(fact.join(tiers, "customer_surrogate_key").join(kinds, "product_surrogate_key"), customers)
    reports = F.array(*[F.struct(F.lit(name).alias("report"), F.col(column).alias("label")) for name, column in
                        (("tier_at_sale", "at_sale"), ("tier_now", "tier_now"), ("category_at_sale", "kind"))])
    return (rows.select("order_year", "quantity", "unit_price", F.inline(reports)).groupBy("report", "order_year", "label")
                .agg(revenue_sum().alias("revenue"), units_sum().alias("units"), F.count(F.lit(1)).alias("lines")))
