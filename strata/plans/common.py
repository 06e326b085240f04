"""Shared inputs of the queries: staged tables, dimensions and the bound fact.

The queries take a ``source``: the folder of the staged tables, from which
dimensions and fact are then built, or a loaded ``Warehouse``, whose stored
tables are read as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import facts, scd2
from strata.sources.staging import read_staged
from strata.plans.warehouse import STAGED_NAMES, Warehouse
from strata.specs import CUSTOMERS, PRODUCTS, DimensionSpec

Source = str | Warehouse
TIER = ("membership_tier",)   # what sales take from the customers


def staged(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return source.staged[name] if isinstance(source, Warehouse) else read_staged(spark, source, name)


def history(spark: SparkSession, source: Source, spec: DimensionSpec, through: str | None = None,
            attributes: Sequence[str] | None = None) -> DataFrame:
    """A dimension after every batch up to ``through`` (all by default), with next_load_date.

    ``attributes`` names those that the caller needs, so that the others are not carried along.
    """
    if isinstance(source, Warehouse):
        stored = source.history(spec)
        return stored if through is None else scd2.as_of_load(stored, through)
    return scd2.build_history(staged(spark, source, spec.staged), spec, through, attributes=attributes)


def dimension(spark: SparkSession, source: Source, spec: DimensionSpec, through: str | None = None) -> DataFrame:
    return history(spark, source, spec, through).select(*spec.columns)


def store(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write ``rows`` in place of what ``path`` held, and read them back.

    Rows are gathered by partition first, which spares small files.  There are
    few order years and months, so each task writes its own file for each of them.
    """
    out = rows.hint("rebalance", *partitions) if set(partitions) - {"order_year", "month"} else rows
    out.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bound_lines(spark: SparkSession, folder: Source, keep_unmatched: bool = False,
                through: str | None = None, only_load: str | None = None,
                customers: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """Every load's deduplicated lines bound to headers and versions valid then.

    ``only_load`` restricts to the lines first landed by that batch (one
    day's fact); the lookups still see everything up to it.  A caller that has
    built a dimension's history up to there passes it in.
    """
    limit = only_load or through
    raw_lines = staged(spark, folder, "staged_order_details")
    raw_headers = staged(spark, folder, "staged_orders")
    lines = facts.distinct_lines(raw_lines, limit)
    if only_load is not None:
        lines = lines.where(F.col("load_date") == only_load)
    spans = facts.header_spans(raw_headers, limit)
    cust = history(spark, folder, CUSTOMERS, limit, TIER) if customers is None else customers
    prod = history(spark, folder, PRODUCTS, limit) if products is None else products
    return facts.bind_lines(lines, spans, cust, prod, keep_unmatched=keep_unmatched,
                            hot=facts.hot_inputs(raw_lines, raw_headers))


def sales(spark: SparkSession, source: Source, customers: DataFrame | None = None,
          products: DataFrame | None = None) -> DataFrame:
    """The whole fact (every load) with version attributes carried along."""
    if isinstance(source, Warehouse):
        return source.sales()
    return bound_lines(spark, source, customers=customers, products=products)


def latest_load(spark: SparkSession, source: Source) -> str:
    """The newest load_date in any staged table."""
    return load_dates(spark, source)[-1]


def load_dates(spark: SparkSession, source: Source, after: str | None = None, through: str | None = None) -> list[str]:
    """Distinct load_dates present in any staged table, ascending (one small list)."""
    days = reduce(DataFrame.unionByName, [staged(spark, source, n).select("load_date") for n in STAGED_NAMES])
    if after is not None:
        days = days.where(F.col("load_date") > after)
    if through is not None:
        days = days.where(F.col("load_date") <= through)
    return [r[0] for r in days.distinct().orderBy("load_date").collect()]
