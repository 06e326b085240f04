"""Audits of staged extracts and dimensions.

Each audit is a set of grouped counts over pre-aggregated rows: copies are
collapsed with a (map-side combined) ``groupBy`` before anything is compared,
so a row repeated millions of times costs one row after the first stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.specs import OPEN_END, DimensionSpec


def copies_by_batch(staged: DataFrame) -> DataFrame:
    """One row per (distinct content, load_date) with ``_copies`` and the content's first batch."""
    content = [c for c in staged.columns if c != "load_date"]
    g = staged.groupBy(*content, "load_date").agg(F.count(F.lit(1)).alias("_copies"))
    first = Window.partitionBy(*content)
    return g.withColumn("_first_load", F.min("load_date").over(first))


def duplicate_rows(staged: DataFrame, table_name: str) -> DataFrame:
    """Per batch: copies made by retries within it, and distinct rows replayed from earlier batches."""
    g = copies_by_batch(staged)
    return (g.groupBy("load_date")
             .agg(F.sum(F.col("_copies") - 1).cast("bigint").alias("retry_copies"),
                  F.count(F.when(F.col("_first_load") < F.col("load_date"), 1)).alias("replayed_rows"))
             .where((F.col("retry_copies") > 0) | (F.col("replayed_rows") > 0))
             .select(F.lit(table_name).alias("table_name"), "load_date", "retry_copies", "replayed_rows"))


def key_violations(customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Repeated order and line keys and dangling references, counting distinct rows."""
    heads = orders.drop("load_date").distinct()
    ls = lines.drop("load_date").distinct()
    dup_order = (heads.groupBy("order_id").agg(F.count(F.lit(1)).alias("occurrences"))
                 .where(F.col("occurrences") > 1)
                 .select(F.lit("duplicate_order").alias("kind"), F.col("order_id").cast("string").alias("key_text"),
                         "occurrences"))
    dup_line = (ls.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit("duplicate_line").alias("kind"),
                        F.concat_ws("/", F.col("order_id").cast("string"), F.col("product_id").cast("string"))
                         .alias("key_text"), "occurrences"))
    known_c = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known_o = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    known_p = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()

    def orphans(rows: DataFrame, col: str, known: DataFrame, kind: str) -> DataFrame:
        return (rows.where(F.col(col).isNotNull()).join(known, col, "left_anti")
                    .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
                    .select(F.lit(kind).alias("kind"), F.col(col).cast("string").alias("key_text"), "occurrences"))

    parts = [dup_order, dup_line,
             orphans(heads, "customer_id", known_c, "orphan_customer"),
             orphans(ls, "order_id", known_o, "orphan_order"),
             orphans(ls, "product_id", known_p, "orphan_product")]
    return reduce(DataFrame.unionByName, parts)


def scd2_violations(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Findings in a dimension's version chains; empty for a well-formed dimension.

    kinds: duplicate_surrogate_key, overlap, gap, bad_interval, active_count,
    open_not_last.  ``surrogate_key`` names the offending row (the later of a
    pair) and is null for per-key findings.
    """
    k = spec.key
    dups = (dim.groupBy("surrogate_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
               .select(F.lit("duplicate_surrogate_key").alias("kind"), F.lit(None).cast("bigint").alias(k),
                       "surrogate_key"))
    w = Window.partitionBy(k).orderBy("effective_date", "surrogate_key")
    v = (dim.select(k, "surrogate_key", "effective_date", "expiry_date", "is_active")
            .withColumn("_next_eff", F.lead("effective_date").over(w))
            .withColumn("_next_sk", F.lead("surrogate_key").over(w)))
    has_next = F.col("_next_eff").isNotNull()
    overlap = v.where(has_next & (F.col("expiry_date") > F.col("_next_eff"))).select(
        F.lit("overlap").alias("kind"), k, F.col("_next_sk").alias("surrogate_key"))
    gap = v.where(has_next & (F.col("expiry_date") < F.col("_next_eff"))).select(
        F.lit("gap").alias("kind"), k, F.col("_next_sk").alias("surrogate_key"))
    bad = v.where(F.col("effective_date") >= F.col("expiry_date")).select(
        F.lit("bad_interval").alias("kind"), k, "surrogate_key")
    open_nl = v.where(has_next & (F.col("expiry_date") == OPEN_END)).select(
        F.lit("open_not_last").alias("kind"), k, "surrogate_key")
    per_key = (v.groupBy(k).agg(F.count(F.when(F.col("is_active"), 1)).alias("_active"),
                                F.max(F.when(~has_next, F.col("is_active").cast("int"))).alias("_last_active"))
                .where((F.col("_active") != 1) | (F.col("_last_active") != 1))
                .select(F.lit("active_count").alias("kind"), k, F.lit(None).cast("bigint").alias("surrogate_key")))
    parts = [dups, overlap, gap, bad, per_key, open_nl]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed(k, k)


def late_writes(staged: DataFrame, spec: DimensionSpec, entity: str) -> DataFrame:
    """Writes a merge ignores: not newer than the key's newest write in an earlier batch."""
    from strata.functions.time import epoch_millis
    k = spec.key
    rows = staged.where(F.col(k).isNotNull() & F.col(spec.ts).isNotNull()).distinct()
    g = copies_by_batch(rows)
    per_batch = rows.groupBy(k, "load_date").agg(F.max(spec.ts).alias("_bmax"))
    earlier = Window.partitionBy(k).orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.withColumn("_prior", F.max("_bmax").over(earlier)).select(k, "load_date", "_prior")
    late = g.join(prior, [k, "load_date"]).where(F.col(spec.ts) <= F.col("_prior"))
    kind = F.when(F.col("_first_load") < F.col("load_date"), "replay").otherwise("late")
    return late.select(F.lit(entity).alias("entity"), F.col(k).alias("key_id"),
                       epoch_millis(spec.ts).alias("last_updated"), "load_date",
                       epoch_millis("_prior").alias("newest_before"), kind.alias("kind"))


QUARANTINE_RULES = ("null_timestamp", "null_customer", "null_order_date", "null_key")


def quarantine_rule(table: str, key_cols: list[str]):
    """The first failing rule of a staged row (null when the row is usable)."""
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
    rule = None

    def add(cond, name):
        nonlocal rule
        rule = F.when(cond, name) if rule is None else rule.when(cond, name)

    if table in ("staged_customers", "staged_products"):
        add(F.col("last_updated").isNull(), "null_timestamp")
    if table == "staged_orders":
        add(F.col("customer_id").isNull(), "null_customer")
        add(F.col("order_date").isNull(), "null_order_date")
    add(null_key, "null_key")
    return rule
