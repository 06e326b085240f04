"""Import then load, end to end, on sources rebuilt from the staged extracts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from strata.plans import common, pipeline, sales
from strata.plans.warehouse import Warehouse
from strata.sources.ingest import not_landed_before
from strata.sources.staging import typed
from strata.specs import CUSTOMERS, FIRST_LOAD, PRODUCTS, SOURCE_TABLES


def _sources(spark, folder, load):
    """The four source tables as they stood at the start of ``load`` (latest write per key)."""
    def latest(name, key, attrs):
        rows = common.staged(spark, folder, name).where((F.col("load_date") <= load) & F.col("last_updated").isNotNull())
        best = rows.groupBy(key).agg(F.max(F.struct("last_updated", *attrs)).alias("b"))
        return best.select(key, *[F.col(f"b.{a}").alias(a) for a in attrs], F.col("b.last_updated").alias("last_updated"))
    return {
        "customers": latest("staged_customers", "customer_id", list(CUSTOMERS.attributes)),
        "products": latest("staged_products", "product_id", ["product_name", "category", "price"]),
        "orders": common.staged(spark, folder, "staged_orders").where(F.col("load_date") <= load)
                        .drop("load_date").distinct(),
        "order_details": common.staged(spark, folder, "staged_order_details").where(F.col("load_date") <= load)
                               .drop("load_date").distinct(),
    }


def test_changed_and_late_orders_are_imported(spark, tmp_path):
    # all rows are made up for this test
    def sources(orders, lines):
        return {
            "customers": spark.sql("SELECT 1L customer_id, 'A' first_name, 'B' last_name, 'a@example.org' email, 'C' address, "
                                   "'Gold' membership_tier, TIMESTAMP_NTZ'2023-01-01 00:00:00' last_updated"),
            "products": spark.sql("SELECT 1L product_id, 'P' product_name, 'Q' category, 10.00BD price, "
                                  "TIMESTAMP_NTZ'2023-01-01 00:00:00' last_updated")
                             .withColumn("price", F.col("price").cast("decimal(10,2)")),
            "orders": spark.createDataFrame(orders, "order_id long, customer_id long, total int").select(
                "order_id", "customer_id", F.expr("TIMESTAMP_NTZ'2023-06-01 00:00:00'").alias("order_date"),
                F.col("total").cast("decimal(10,2)").alias("total_amount")),
            "order_details": spark.createDataFrame(lines, "order_id long, product_id long, quantity int").withColumn(
                "unit_price", F.lit(None).cast("decimal(10,2)")),
        }
    staging, wh, day = str(tmp_path / "staging"), str(tmp_path / "warehouse"), "2024-01-02"
    pipeline.run_initial(spark, sources([(5, 1, 10), (9, None, 10)], [(5, 1, 1), (9, 1, None)]), staging, wh, prefix="p2_")
    later = sources([(5, 1, 30), (9, None, 10), (3, 1, 20)], [(5, 1, 1), (9, 1, None), (5, 1, 2), (3, 1, 1)])
    for _ in range(2):  # a rerun lands and loads the same
        counts = pipeline.run_daily(spark, later, staging, wh, day, prefix="p2_")
        landed = {n: df.where(F.col("load_date") == day) for n, df in pipeline.landed_staging(spark, staging).items()}
        assert sorted((r.order_id, int(r.total_amount)) for r in landed["staged_orders"].collect()) == [(3, 20), (5, 30)]
        assert sorted((r.order_id, r.quantity) for r in landed["staged_order_details"].collect()) == [(3, 1), (5, 2)]
        assert counts["fact_sales"] == 2
    # digests of the first batch are enough to know its rows
    rows = typed(later["orders"])
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{staging}/staged_orders/load_date={FIRST_LOAD}")
    assert not_landed_before(rows, next(t for t in SOURCE_TABLES if t.name == "orders"), staging, "2024-01-03").isEmpty()


def test_tables_can_be_queried_by_name_after_an_import(spark, sf, tmp_path):
    staging, wh, days = str(tmp_path / "staging"), str(tmp_path / "warehouse"), common.load_dates(spark, sf)
    pipeline.run_initial(spark, _sources(spark, sf, FIRST_LOAD), staging, wh)
    assert spark.table("dim_customers").count() == common.dimension(spark, sf, CUSTOMERS, FIRST_LOAD).count()
    pipeline.run_daily(spark, _sources(spark, sf, days[20]), staging, wh, days[20])
    stored = Warehouse(spark, wh, pipeline.landed_staging(spark, staging))
    for name, want in (("dim_customers", stored.dimension(CUSTOMERS)), ("dim_products", stored.dimension(PRODUCTS)), ("fact_sales", stored.fact())):
        assert sorted(map(tuple, spark.table(name).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert {r.load_date for r in spark.sql("SELECT DISTINCT load_date FROM fact_sales").collect()} == {FIRST_LOAD, days[20]}
    report = sales.sales_report(spark)
    got = {(r.order_year, r.label): (r.revenue, r.units, r["lines"]) for r in report.where("report = 'tier_now'").collect()}
    want = {(r.order_year, r.tier): (r.revenue, r.units, r["lines"]) for r in sales.sales_by_tier_current(spark, stored).collect()}
    assert got == want
    assert report.groupBy("order_year").pivot("report").sum("lines").where("tier_now != tier_at_sale OR tier_now != category_at_sale").isEmpty()
