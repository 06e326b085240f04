"""Table specifications, schemas and fixed values of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

# Open end of a current version: 9999-12-31 00:00:00 as epoch milliseconds.
OPEN_END = 253402214400000

# Batch label of the first, full-snapshot load.
FIRST_LOAD = "2024-01-01"

MONEY = DecimalType(10, 2)
REVENUE = DecimalType(38, 2)
DAY_MS = 86_400_000


@dataclass(frozen=True)
class DimensionSpec:
    """A Type 2 dimension kept from a staged table of source writes."""

    name: str                    # dimension table name, e.g. dim_customers
    staged: str                  # staged table it is built from
    key: str                     # business key
    attributes: tuple[str, ...]  # versioned attributes, in tie-break order
    ts: str = "last_updated"     # source write time; becomes effective_date

    @property
    def columns(self) -> list[str]:
        return ["surrogate_key", self.key, *self.attributes,
                "effective_date", "expiry_date", "is_active", "load_date"]


CUSTOMERS = DimensionSpec("dim_customers", "staged_customers", "customer_id",
                          ("first_name", "last_name", "email", "address", "membership_tier"))
PRODUCTS = DimensionSpec("dim_products", "staged_products", "product_id",
                         ("product_name", "category", "price"))


@dataclass(frozen=True)
class SourceTable:
    """How one source table is imported incrementally."""

    name: str          # source table name, also the mark's table_name
    staged: str        # staging table it lands in
    check_col: str     # high-water-mark column
    split_col: str     # integer column for parallel range reads
    kind: str          # "timestamp" or "id"

    @property
    def default_mark(self) -> str:
        return "0" if self.kind == "id" else "1970-01-01 00:00:00"


# Per-table import settings: check column, split column and kind of mark.
SOURCE_TABLES = (
    SourceTable("customers", "staged_customers", "last_updated", "customer_id", "timestamp"),
    SourceTable("products", "staged_products", "last_updated", "product_id", "timestamp"),
    SourceTable("orders", "staged_orders", "order_date", "order_id", "timestamp"),
    SourceTable("order_details", "staged_order_details", "order_id", "order_id", "id"),
)
SOURCE_BY_NAME = {t.name: t for t in SOURCE_TABLES}

STAGED_SCHEMAS: dict[str, StructType] = {
    "staged_customers": StructType([
        StructField("customer_id", LongType()), StructField("first_name", StringType()),
        StructField("last_name", StringType()), StructField("email", StringType()),
        StructField("address", StringType()), StructField("membership_tier", StringType()),
        StructField("last_updated", TimestampNTZType()), StructField("load_date", StringType())]),
    "staged_products": StructType([
        StructField("product_id", LongType()), StructField("product_name", StringType()),
        StructField("category", StringType()), StructField("price", MONEY),
        StructField("last_updated", TimestampNTZType()), StructField("load_date", StringType())]),
    "staged_orders": StructType([
        StructField("order_id", LongType()), StructField("customer_id", LongType()),
        StructField("order_date", TimestampNTZType()), StructField("total_amount", MONEY),
        StructField("load_date", StringType())]),
    "staged_order_details": StructType([
        StructField("order_id", LongType()), StructField("product_id", LongType()),
        StructField("quantity", IntegerType()), StructField("unit_price", MONEY),
        StructField("load_date", StringType())]),
    "staged_customer_deletes": StructType([
        StructField("customer_id", LongType()), StructField("deleted_at", TimestampNTZType()),
        StructField("load_date", StringType())]),
    "staged_product_deletes": StructType([
        StructField("product_id", LongType()), StructField("deleted_at", TimestampNTZType()),
        StructField("load_date", StringType())]),
}

TRACKING_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("last_value", StringType()),
    StructField("last_load_date", StringType())])

FACT_COLUMNS = ["order_id", "customer_surrogate_key", "product_surrogate_key", "order_date",
                "quantity", "unit_price", "total_amount", "order_year", "load_date"]

FACT_SCHEMA = StructType([
    StructField("order_id", LongType()), StructField("customer_surrogate_key", LongType()),
    StructField("product_surrogate_key", LongType()), StructField("order_date", LongType()),
    StructField("quantity", IntegerType()), StructField("unit_price", MONEY),
    StructField("total_amount", MONEY), StructField("order_year", StringType()),
    StructField("load_date", StringType())])


def dimension_schema(spec: DimensionSpec) -> StructType:
    staged = STAGED_SCHEMAS[spec.staged]
    attr = [staged[a] for a in spec.attributes]
    return StructType([StructField("surrogate_key", LongType()), StructField(spec.key, LongType()),
                       *attr, StructField("effective_date", LongType()),
                       StructField("expiry_date", LongType()), StructField("is_active", BooleanType()),
                       StructField("load_date", StringType())])
