"""Sales fact: order lines bound to the dimension versions valid at order time.

A line of load L is bound to

* its header: the newest distinct header of the order landed up to L
  (latest first batch, then greatest total, customer and date),
* the customer version and the product version with
  ``effective_date <= order_date < expiry_date`` in the dimension as it stood
  after load L, active or not.

The dimension inputs come from ``scd2.build_history`` (with ``next_load_date``)
or from a stored snapshot (where it is null); in both cases "as it stood after
L" is the version row's own interval unless its successor was created by a
later load, in which case it was still open at L.  So every load - one day or
all of history at once - is a single set of keyed joins with a range condition,
never a loop over days.  Hot customers and products (a house account, a
best-selling product) are split into sub-keys before their joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import as_millis, year_text
from strata.operators.asof import last_version
from strata.operators.skew import DEFAULT_ROWS_PER_SPLIT, SALT, hot_keys, hot_keys_of_table, split_hot_keys
from strata.specs import FACT_COLUMNS

START_OF_TIME = -(1 << 62)
MANY_VERSIONS = 64
LINE_KEY = ("order_id", "product_id")   # what tells the lines of a hot customer or product apart
REASONS = ("no_header", "no_customer", "customer_not_yet_valid", "no_product", "product_not_yet_valid")


def distinct_lines(lines: DataFrame, through: str | None = None) -> DataFrame:
    """Lines with exact copies (ignoring load_date) counted once, at their first batch.

    Lines and headers are dealt out by order before anything else, so that
    copies, spans and the join of both need no other shuffle.
    """
    x = lines if through is None else lines.where(F.col("load_date") <= through)
    x = x.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return (x.select("order_id", "product_id", "quantity", "unit_price", "load_date").repartition("order_id")
             .groupBy("order_id", "product_id", "quantity", "unit_price")
             .agg(F.min("load_date").alias("load_date")))


def distinct_headers(headers: DataFrame, through: str | None = None) -> DataFrame:
    """Distinct header contents (ignoring load_date) with the first batch that landed each."""
    x = headers if through is None else headers.where(F.col("load_date") <= through)
    return (x.where(F.col("order_id").isNotNull())
             .select("order_id", "customer_id", "order_date", "total_amount", "load_date").repartition("order_id")
             .groupBy("order_id", "customer_id", "order_date", "total_amount")
             .agg(F.min("load_date").alias("first_load")))


def header_spans(headers: DataFrame, through: str | None = None) -> DataFrame:
    """Which header an order's lines see at each load.

    Per (order, first batch) the greatest (total_amount, customer_id,
    order_date) wins; it is valid from that batch until the order's next one.
    Output: order_id, customer_id, order_date (epoch ms), total_amount,
    span_from, span_to (null = still valid).
    """
    d = distinct_headers(headers.withColumn("order_date", as_millis(headers, "order_date")), through)
    best = (d.groupBy("order_id", "first_load")
             .agg(F.max(F.struct("total_amount", "customer_id", "order_date")).alias("_h")))
    nxt = Window.partitionBy("order_id").orderBy("first_load")
    return best.select(
        "order_id", F.col("_h.customer_id").alias("customer_id"),
        F.col("_h.order_date").alias("order_date"),
        F.col("_h.total_amount").alias("total_amount"),
        F.col("first_load").alias("span_from"),
        F.lead("first_load").over(nxt).alias("span_to"))


def latest_headers(headers: DataFrame, through: str | None = None) -> DataFrame:
    """One header per order: the one its lines would see at the last load."""
    return (header_spans(headers, through).where(F.col("span_to").isNull())
            .select("order_id", "customer_id", "order_date", "total_amount"))


def version_lookup(dim: DataFrame, key: str, prefix: str, carry: dict[str, str]) -> DataFrame:
    """Dimension versions renamed for a point-in-time join.

    ``carry`` maps dimension columns to output names (attributes to bring along).
    """
    nxt = F.col("next_load_date") if "next_load_date" in dim.columns else F.lit(None).cast("string")
    return dim.select(
        F.col(key).alias(f"{prefix}key"), F.col("surrogate_key").alias(f"{prefix}sk"),
        F.col("effective_date").alias(f"{prefix}eff"), F.col("expiry_date").alias(f"{prefix}exp"),
        F.col("load_date").alias(f"{prefix}vload"), nxt.alias(f"{prefix}next"),
        *[F.col(c).alias(o) for c, o in carry.items()])


def _valid_then(prefix: str, key: Column, ts: Column, load: Column | None) -> Column:
    """The version row was valid at ``ts`` in the dimension as it stood after ``load``.

    With ``load`` None the dimension is taken as it is (no earlier state).
    """
    p = prefix
    base = (F.col(f"{p}key") == key) & (F.col(f"{p}eff") <= ts)
    if load is None:
        return base & (ts < F.col(f"{p}exp"))
    still_open = F.col(f"{p}next").isNotNull() & (F.col(f"{p}next") > load)
    return base & (F.col(f"{p}vload") <= load) & ((ts < F.col(f"{p}exp")) | still_open)


def with_time_before(versions: DataFrame, prefix: str) -> DataFrame:
    """Add a row without surrogate key for the time before each key's first version.

    A lookup then tells a key that is not valid yet from one that no load up
    to the line's has seen, without a second join.
    """
    p = prefix
    before = (versions.groupBy(f"{p}key").agg(F.min(f"{p}eff").alias(f"{p}exp"), F.min(f"{p}vload").alias(f"{p}vload"))
                      .withColumn(f"{p}eff", F.lit(START_OF_TIME)))
    return versions.unionByName(before, allowMissingColumns=True)


def long_histories(dim: DataFrame, key: str, versions: int = MANY_VERSIONS) -> DataFrame | None:
    """The keys of a stored dimension that have more than ``versions`` versions, or None if there are none."""
    found = dim.groupBy(key).count().where(F.col("count") > versions).select(key)
    return None if found.isEmpty() else found


def _join_long(x: DataFrame, versions: DataFrame, prefix: str, key: str, how: str, as_of_load: bool) -> DataFrame:
    """As ``join_versions``, for keys with so many versions that no line should meet them all."""
    p, when = prefix, F.coalesce(F.col("order_date"), F.lit(START_OF_TIME))
    keys = (F.col(key), F.col(f"{p}key"))
    found = last_version(x, versions, keys, (when, F.col(f"{p}eff")), f"{p}found")
    pick = F.col(f"{p}found")
    if as_of_load:
        # versions of a key start and land in the same order, so the earlier of both answers was valid and known
        found = last_version(found, versions.select(f"{p}eff", *[c for c in versions.columns if c != f"{p}eff"]), keys,
                             (F.col("load_date"), F.col(f"{p}vload")), f"{p}known")
        known = F.col(f"{p}known")
        known = F.when(known.isNotNull(), F.struct(*[known[c].alias(c) for c in versions.columns]))
        pick = F.when(pick[f"{p}eff"] <= known[f"{p}eff"], pick).when(pick.isNotNull(), known)
    rows = found.withColumn(f"{p}found", pick).drop(f"{p}known")
    pick, load = F.col(f"{p}found"), F.col("load_date")
    valid = when < pick[f"{p}exp"]
    if as_of_load:
        valid = valid | F.coalesce(pick[f"{p}next"] > load, F.lit(False))
    rows = rows.withColumn(f"{p}found", F.when(valid, pick))
    rows = rows.select(*x.columns, *[F.col(f"{p}found")[c].alias(c) for c in versions.columns])
    return rows if how == "left" else rows.where(F.col(f"{p}key").isNotNull())


def join_versions(x: DataFrame, versions: DataFrame, prefix: str, key: str, how: str, rows_per_split: int | None,
                  hot: DataFrame | None, as_of_load: bool, long: DataFrame | None = None,
                  spread_by: Sequence[str] = LINE_KEY) -> DataFrame:
    """Add the version that was valid for each row; ``long`` names the keys with long histories, if there are any."""
    if long is not None:
        names = long.toDF("_long")
        parts = [(x.join(names, F.col(key) == F.col("_long"), kind), versions.join(names, F.col(f"{prefix}key") == F.col("_long"), kind))
                 for kind in ("left_semi", "left_anti")]
        return _join_long(*parts[0], prefix, key, how, as_of_load).unionByName(
            join_versions(*parts[1], prefix, key, how, rows_per_split, hot, as_of_load, spread_by=spread_by))
    big, small = split_hot_keys(x, versions, [key], [f"{prefix}key"], rows_per_split, hot=hot, spread_by=spread_by)
    small = small.withColumnRenamed(SALT, "_vsalt")
    load = F.col("load_date") if as_of_load else None
    when = F.coalesce(F.col("order_date"), F.lit(START_OF_TIME))
    cond = _valid_then(prefix, F.col(key), when, load) & (F.col(SALT) == F.col("_vsalt"))
    return big.join(small, cond, how).drop(SALT, "_vsalt")


def join_histories(x: DataFrame, histories: Sequence[tuple[DataFrame, str, bool]], key: str, hot: DataFrame | None) -> DataFrame:
    """Add the version that was valid for each row in each of several histories of ``key``, or nulls.

    ``histories`` holds versions, prefix and as_of_load of each (see ``join_versions``).
    The rows are dealt out by ``key`` once for all of them.
    """
    rows, when = None, F.coalesce(F.col("order_date"), F.lit(START_OF_TIME))
    for versions, prefix, as_of_load in histories:
        big, small = split_hot_keys(x, versions, [key], [f"{prefix}key"], hot=hot, spread_by=LINE_KEY)
        small = small.withColumnRenamed(SALT, "_vsalt")
        cond = _valid_then(prefix, F.col(key), when, F.col("load_date") if as_of_load else None) & (F.col(SALT) == F.col("_vsalt"))
        rows = (big if rows is None else rows).join(small, cond, "left").drop("_vsalt")
    return rows.drop(SALT)


def hot_inputs(raw_lines: DataFrame, raw_headers: DataFrame,
               rows_per_split: int | None = DEFAULT_ROWS_PER_SPLIT) -> dict[str, DataFrame] | None:
    """Hot products and customers counted on the raw staged tables.

    Counting the raw rows (copies included, which only errs towards
    splitting) needs one column and hardly a shuffle, instead of recomputing
    the deduplicated inputs.
    """
    if rows_per_split is None:
        return None
    return {"product_id": hot_keys_of_table(raw_lines, "product_id", rows_per_split),
            # orders per customer stand in for lines per customer (an order has few lines)
            "customer_id": hot_keys_of_table(raw_headers, "customer_id", max(1, rows_per_split // 4))}


def bind_lines(lines: DataFrame, spans: DataFrame, customers: DataFrame, products: DataFrame,
               keep_unmatched: bool = False,
               rows_per_split: int | None = DEFAULT_ROWS_PER_SPLIT,
               as_of_load: bool = True, hot: dict[str, DataFrame] | None = None,
               prune_versions: bool = False, carry: Sequence[str] = (),
               long: dict[str, DataFrame | None] | None = None) -> DataFrame:
    """Bind deduplicated lines to headers and dimension versions.

    ``customers`` / ``products``: dimension frames (snapshot or history).
    Returns the fact columns plus customer_id, membership_tier, product_id (of
    the version), product_name, category and list_price, so analyses need no
    second join, and the columns of ``lines`` named in ``carry``.  If ``customers``
    has a column ``tier_now``, it comes along too.
    With ``keep_unmatched`` every line is kept and unbound ones carry a
    ``reason``; otherwise only bound lines are returned.  ``hot`` gives the hot
    keys (see ``hot_inputs``); by default they are counted on ``lines`` and
    ``spans``.  ``prune_versions`` first keeps only the versions of customers
    and products the lines mention (a left-semi join on the distinct keys,
    which Spark broadcasts when they are few) - worth it when a small day of
    lines meets a large dimension.  ``as_of_load=False``
    looks versions up in the dimensions exactly as given (e.g. only today's
    active versions) instead of as they stood after each line's load.  ``long``
    holds the customers and products with long histories (see ``long_histories``),
    whose lines don't meet every version.
    """
    long = long or {}
    how = "left" if keep_unmatched else "inner"
    now = [c for c in ("tier_now",) if c in customers.columns]
    cv = version_lookup(customers, "customer_id", "c_", {c: c for c in ("membership_tier", *now)})
    pv = version_lookup(products, "product_id", "p_", {"product_name": "product_name", "category": "category",
                                                        "price": "list_price"})
    h = spans.select(F.col("order_id").alias("h_order_id"), "customer_id", "order_date", "total_amount",
                     "span_from", "span_to", F.lit(True).alias("_header"))

    # Hot customers and products are counted on the inputs (headers, deduplicated
    # lines; map-side combined, so the shuffle carries one row per key and
    # partition), never on the joined intermediate results.  Lines and headers
    # are already dealt out by order; an order is taken to have few lines.
    hot_p = hot_c = None
    if rows_per_split is not None:
        if hot is None:
            hot = {"product_id": hot_keys(lines, ["product_id"], rows_per_split),
                   "customer_id": hot_keys(spans.where(F.col("span_to").isNull()), ["customer_id"],
                                           max(1, rows_per_split // 4))}
        hot_p, hot_c = hot["product_id"], hot["customer_id"]
    cond = ((F.col("order_id") == F.col("h_order_id")) & (F.col("span_from") <= F.col("load_date"))
            & (F.col("span_to").isNull() | (F.col("load_date") < F.col("span_to"))))
    x = lines.join(h, cond, how).drop("h_order_id", "span_from", "span_to")
    if prune_versions:
        cust_keys = x.select(F.col("customer_id").alias("c_key")).where(F.col("c_key").isNotNull()).distinct()
        prod_keys = lines.select(F.col("product_id").alias("p_key")).distinct()
        cv = cv.join(cust_keys, "c_key", "left_semi")
        pv = pv.join(prod_keys, "p_key", "left_semi")

    if keep_unmatched:
        cv, pv = with_time_before(cv, "c_"), with_time_before(pv, "p_")
        x = x.withColumn("reason", F.when(F.col("_header").isNull(), "no_header"))

    # Customers first lets the lines stay dealt out by order for that step; customers last keeps
    # an order's lines together in the result, which analyses then sum up by order or customer.
    sides = [(cv, "c_", "customer_id", hot_c), (pv, "p_", "product_id", hot_p)]
    for versions, prefix, key, hot_here in sides if keep_unmatched else reversed(sides):
        if keep_unmatched and key == "customer_id":
            # the lines of an order and load share their customer version, so they wait for it where they are
            orders = x.where(F.col(key).isNotNull()).select("order_id", "load_date", key, "order_date").distinct()
            found = join_versions(orders, versions, prefix, key, "inner", rows_per_split, hot_here, as_of_load, long.get(key), ["order_id"])
            found = found.select(F.col("order_id").alias("_order"), F.col("load_date").alias("_load"), *versions.columns)
            # loads are compared as a range, since Spark would deal the lines out again for a second key
            x = x.join(found, (F.col("order_id") == F.col("_order")) & F.col("load_date").between(F.col("_load"), F.col("_load")), how)
            x = x.drop("_order", "_load")
        else:
            x = join_versions(x, versions, prefix, key, how, rows_per_split, hot_here, as_of_load, long.get(key))
        if keep_unmatched:
            # said at once, so that the next join needn't carry what it follows from
            name = key.removesuffix("_id")
            x = x.withColumn("reason", F.coalesce("reason", F.when(F.col(f"{prefix}key").isNull(), f"no_{name}")
                                                             .when(F.col(f"{prefix}sk").isNull(), f"{name}_not_yet_valid")))

    out = [F.col("order_id"), F.col("c_sk").alias("customer_surrogate_key"),
           F.col("p_sk").alias("product_surrogate_key"), F.col("order_date"), F.col("quantity"),
           F.col("unit_price"), F.col("total_amount"), year_text("order_date").alias("order_year"),
           F.col("load_date"), F.col("customer_id"), F.col("membership_tier"),
           F.col("product_id"), F.col("product_name"), F.col("category"), F.col("list_price"), *now]
    if not keep_unmatched:
        return x.select(*out, *carry)
    # what a line without a fact row still has: its own columns and its header's
    known = {"order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "total_amount", "load_date",
             "reason", *carry}
    found = x.select(*out, *carry, "reason")
    return found.select(*[F.col(c) if c in known else F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in found.columns])


def _join_in_time(x: DataFrame, versions: DataFrame, prefix: str, key: str, hot: DataFrame | None) -> DataFrame:
    """Add the versions valid at order time in the dimension as it stood after some load in [_from, _until)."""
    p = prefix
    big, small = split_hot_keys(x, versions, [key], [f"{p}key"], hot=hot, spread_by=LINE_KEY)
    small = small.withColumnRenamed(SALT, "_vsalt")
    since = F.greatest("_from", f"{p}vload")
    # an older version than the order's was still open until a load brought the next one
    until = F.least("_until", F.when(F.col("order_date") >= F.col(f"{p}exp"), F.coalesce(F.col(f"{p}next"), F.lit(""))))
    cond = ((F.col(key) == F.col(f"{p}key")) & (F.col(SALT) == F.col("_vsalt")) & (F.col(f"{p}eff") <= F.col("order_date"))
            & F.col("_from").isNotNull() & (until.isNull() | (since < until)))
    found = F.col(f"{p}key").isNotNull()
    return big.join(small, cond, "left").withColumns({"_from": F.when(found, since), "_until": F.when(found, until)}).drop(SALT, "_vsalt")


def bind_when_complete(lines: DataFrame, spans: DataFrame, customers: DataFrame, products: DataFrame,
                       hot: dict[str, DataFrame]) -> DataFrame:
    """Bind each line at the first load, its own or a later one, after which its header and both versions are there.

    Returns every line once, with the columns of ``bind_lines`` and ``bound_load``.
    A line that still waits has a null ``bound_load`` and the ``reason``.
    Headers and versions hold for a range of loads each, so a line meets only
    those that held at its own load or came later, and the earliest range that
    all three share decides; no load is tried one by one.
    """
    cv = version_lookup(customers, "customer_id", "c_", {"membership_tier": "membership_tier"})
    pv = version_lookup(products, "product_id", "p_", {"product_name": "product_name", "category": "category", "price": "list_price"})
    h = spans.select(F.col("order_id").alias("h_order_id"), "customer_id", "order_date", "total_amount", "span_from",
                     F.col("span_to").alias("_until"))
    x = lines.join(h, (F.col("order_id") == F.col("h_order_id")) & (F.col("_until").isNull() | (F.col("load_date") < F.col("_until"))), "left")
    x = x.withColumn("_from", F.when(F.col("h_order_id").isNotNull(), F.greatest("load_date", "span_from")))
    x = _join_in_time(x, cv, "c_", "customer_id", hot["customer_id"])
    x = _join_in_time(x, pv, "p_", "product_id", hot["product_id"])
    has = F.when(F.col("p_key").isNotNull(), 3).when(F.col("c_key").isNotNull(), 2).when(F.col("h_order_id").isNotNull(), 1).otherwise(0)
    own = ["order_id", "product_id", "quantity", "unit_price", "load_date"]
    found = F.struct(F.col("c_sk").alias("customer_surrogate_key"), F.col("p_sk").alias("product_surrogate_key"), "order_date",
                     "total_amount", year_text("order_date").alias("order_year"), "customer_id", "membership_tier", "product_name",
                     "category", "list_price", F.col("_from").alias("bound_load"), has.alias("has"))
    best = x.groupBy(*own).agg(F.min_by(found, F.struct(-has, F.coalesce("_from", F.lit("")))).alias("best")).select(*own, "best.*")
    reason = F.when(F.col("has") == 0, "no_header").when(F.col("has") == 1, "no_customer").when(F.col("has") == 2, "no_product")
    return best.withColumn("reason", reason).drop("has")


def fact_columns(bound: DataFrame) -> DataFrame:
    """Just the stored fact's columns."""
    return bound.select(*FACT_COLUMNS)
