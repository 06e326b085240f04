"""Analyses for marketing: what tier changes do to spending, which products sell together, who will order again."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import revenue_sum
from strata.functions.text import label
from strata.functions.time import as_millis, millis_to_ts
from strata.operators import scd2
from strata.operators.skew import SALT, split_hot_keys
from strata.plans.common import TIER, Source, history, sales, staged
from strata.specs import CUSTOMERS, DAY_MS

log = logging.getLogger(__name__)
PAST_PERIODS = 1   # the latest period is the most like the next one


def _month(ms: Column) -> Column:
    """Months since year 0."""
    t = millis_to_ts(ms)
    return F.year(t) * 12 + F.month(t) - 1


def month_number(month: str) -> int:
    return int(month[:4]) * 12 + int(month[5:]) - 1


def tier_change_effect(spark: SparkSession, source: Source, first: str = "2024-01", last: str = "2025-03", months: int = 3) -> DataFrame:
    """What customers who changed tier in a month gained in revenue, against those who kept the old tier meanwhile.

    A customer's gain in month m is the revenue of the ``months`` months after it less
    that of the ``months`` before it.  Movers changed tier in m and at no other
    time from the first to the last of these months; their peers never did.
    Tiers, changes and sales are spread over the months whose window holds them
    and added up once per customer and month.
    """
    low, high = F.lit(month_number(first)), F.lit(month_number(last))
    customers = history(spark, source, CUSTOMERS, attributes=TIER)

    def windows(begins: Column, ends: Column) -> Column:
        """The months from ``begins`` to ``ends`` that are reported."""
        a, b = F.greatest(begins, low), F.least(ends, high)
        return F.explode(F.when(a <= b, F.sequence(a, b))).alias("m")

    # the version held just before the window, so customers who came later have none
    held = customers.where("effective_date < expiry_date").select(
        "customer_id", label("membership_tier").alias("tier"), F.lit(True).alias("held"),
        windows(_month(F.col("effective_date")) + 1 + months, _month(F.col("expiry_date")) + months))
    at = _month(F.col("changed_at"))
    changed = (scd2.changes(customers, CUSTOMERS, "membership_tier", label)
               .select("customer_id", F.struct("old", "new").alias("change"), at.alias("at"), windows(at - months, at + months))
               .select("customer_id", "m", F.lit(1).alias("changes"), F.when(F.col("at") == F.col("m"), F.col("change")).alias("change")))
    sold = (sales(spark, source, customers=customers).groupBy("customer_id", _month(F.col("order_date")).alias("at"))
            .agg(revenue_sum().alias("revenue")).select("customer_id", "revenue", "at", windows(F.col("at") - months, F.col("at") + months))
            .select("customer_id", "m", (F.col("revenue") * F.signum(F.col("at") - F.col("m")).cast("int")).cast("decimal(38,2)").alias("gain")))
    per = (held.unionByName(changed, allowMissingColumns=True).unionByName(sold, allowMissingColumns=True).groupBy("customer_id", "m")
           .agg(F.max("held").alias("held"), F.max("tier").alias("tier"), F.count("changes").alias("changes"), F.max("change").alias("change"),
                F.coalesce(F.sum("gain"), F.lit(0)).alias("gain"))
           .where("held AND (changes = 0 OR changes = 1 AND change IS NOT NULL)"))
    means = (per.groupBy("m", F.when(F.col("changes") == 0, F.col("tier")).otherwise(F.col("change.old")).alias("old_tier"), "change")
             .agg(F.count(F.lit(1)).alias("n"), (F.sum("gain").cast("double") / F.count(F.lit(1))).alias("mean")))
    movers = means.where("change IS NOT NULL").select("m", "old_tier", F.col("change.new").alias("new_tier"), F.col("n").alias("movers"),
                                                      F.col("mean").alias("mover_gain"))
    peers = means.where("change IS NULL").select(F.col("m").alias("_m"), F.col("old_tier").alias("_tier"), F.col("n").alias("peers"),
                                                 F.col("mean").alias("peer_gain"))
    month = F.concat_ws("-", F.floor(F.col("m") / 12).cast("string"), F.lpad((F.col("m") % 12 + 1).cast("string"), 2, "0"))
    return (movers.join(peers, (F.col("m") == F.col("_m")) & F.col("old_tier").eqNullSafe(F.col("_tier")), "left")
            .select(month.alias("month"), "old_tier", "new_tier", "movers", F.coalesce("peers", F.lit(0)).alias("peers"), "mover_gain",
                    "peer_gain", (F.col("mover_gain") - F.col("peer_gain")).alias("effect")))


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance they do.

    Returns don't count, and repeated lines count once.  The pairs of an order are
    made by a join on the order, so a very large order is split over tasks too.
    """
    bought = (staged(spark, source, "staged_order_details").where((F.col("quantity") > 0) & F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
              .select("order_id", "product_id").distinct())
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first, second = (bought.select(F.col("order_id").alias(f"order_{x}"), F.col("product_id").alias(f"product_{x}")) for x in "ab")
    first, second = split_hot_keys(first, second, ["order_a"], ["order_b"], 10_000)
    pairs = first.join(second.withColumnRenamed(SALT, "_part"), (F.col("order_a") == F.col("order_b")) & (F.col(SALT) == F.col("_part"))
                       & (F.col("product_a") < F.col("product_b")))
    both = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    for x in "ab":
        both = both.join(orders.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")), f"product_{x}")
    total = bought.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def _habits(orders: DataFrame, day: int, span: int) -> DataFrame:
    """For each customer with orders before ``day``: classes of how long ago the last was and how many there were."""
    past = orders.where(F.col("order_date") < day).groupBy("customer_id").agg(F.max("order_date").alias("last"), F.count(F.lit(1)).alias("n"))
    return past.select("customer_id", F.least(F.floor((F.lit(day) - F.col("last")) * 3 / span), F.lit(12)).cast("int").alias("idle"),
                       F.least(F.floor(F.log2("n")), F.lit(6)).cast("int").alias("habit"))


def customer_return_probability(spark: SparkSession, source: Source, load: str = "2025-04-01", days: int = 90) -> DataFrame:
    """How likely each customer is to order within ``days`` days of ``load``, and whether they did.

    Customers are classed by the time since their last order and by their number of orders.
    Of each class, the share that ordered again in earlier periods of the same
    length is the forecast, drawn towards the share of all customers where a class
    is small.  Only batches up to ``load`` are learned from.
    """
    start, span = int((datetime.fromisoformat(load) - datetime(1970, 1, 1)).total_seconds()) * 1000, days * DAY_MS
    customers = history(spark, source, CUSTOMERS, load).groupBy("customer_id").agg(F.min("effective_date").alias("since"))
    headers = staged(spark, source, "staged_orders")
    headers = headers.select("order_id", "customer_id", as_millis(headers, "order_date").alias("order_date"), "load_date").where("customer_id IS NOT NULL")
    known = headers.where(F.col("load_date") <= load).select("order_id", "customer_id", "order_date").distinct()
    classes = ["idle", "habit"]

    def judged(day: int, orders: DataFrame) -> DataFrame:
        """Every customer of that day with their class, and whether they ordered from then on."""
        again = orders.where((F.col("order_date") >= day) & (F.col("order_date") < day + span)).select("customer_id").distinct()
        return (customers.where((F.col("since") < day) | F.lit(day == start)).join(_habits(known, day, span), "customer_id", "left")
                .join(again.withColumn("returned", F.lit(True)), "customer_id", "left")
                .select("customer_id", *[F.coalesce(c, F.lit(-1)).alias(c) for c in classes], F.coalesce("returned", F.lit(False)).alias("returned")))

    past = scd2.union_all([judged(start - (i + 1) * span, known) for i in range(PAST_PERIODS)])
    seen = past.groupBy(*classes).agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("k"))
    overall = seen.agg((F.sum("k") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    rates = seen.select(*classes, ((F.col("k") + 20 * F.lit(float(overall))) / (F.col("n") + 20)).alias("rate"))
    found = judged(start, headers).join(F.broadcast(rates), classes, "left").select(
        "customer_id", F.coalesce("rate", F.lit(float(overall))).alias("return_probability"), "returned")
    log.info("forecast for %s: %s", load, forecast_quality(found).first().asDict())
    return found


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """One row: customers, mean forecast and true share, mean forecast of both outcomes, and the mean squared error (Brier score)."""
    p, came = F.col("return_probability"), F.col("returned")
    return forecast.agg(F.count(F.lit(1)).alias("customers"), F.avg(p).alias("forecast"), F.avg(came.cast("int")).alias("returned"),
                        F.avg(F.when(came, p)).alias("forecast_of_returned"), F.avg(F.when(~came, p)).alias("forecast_of_others"),
                        F.avg((p - came.cast("int")) ** 2).alias("squared_error"))
