"""Plan checks: filters reach the scan, no nested-loop joins, no Python in the hot path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import scd2
from strata.plans import common, corrections, ingest, sales
from strata.plans.jobs import open_warehouse
from strata.specs import CUSTOMERS, PRODUCTS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bound_fact_plan_has_no_nested_loops_or_python(spark, sf):
    plan = _plan(common.bound_lines(spark, sf, keep_unmatched=True))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_load_date_filter_is_pushed_into_the_scan(spark, sf):
    df = ingest.read_staging_typed(spark, sf).where(F.col("load_date") == "2024-01-01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(load_date), EqualTo(load_date,2024-01-01)]" in plan
    assert "ReadSchema: struct<product_id:bigint,product_name:string,category:string,price:decimal(10,2)," in plan


def test_registered_staging_prunes_partitions(spark, sf):
    import tempfile
    root = tempfile.mkdtemp(prefix="strata-prune-")
    ingest.register_staging_partitions(spark, sf, root=root, table="prune_customers").collect()
    df = spark.table("prune_customers").where(F.col("load_date") == "2024-01-01")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(load_date" in plan
    assert df.count() == common.staged(spark, sf, "staged_customers").where("load_date = '2024-01-01'").count()


def _shuffles_of_lines(df) -> int:
    """How often the staged order lines are dealt out by a key on their way to the result."""
    tree = [(len(row) - len(row.lstrip(" :+-*()0123456789")), row) for row in _plan(df).splitlines()]
    most = 0
    for i, (depth, row) in enumerate(tree):
        if "FileScan" in row and "unit_price" in row:
            found = 0
            for above, name in reversed(tree[:i]):
                if above < depth:
                    depth, found = above, found + ("Exchange hashpartitioning" in name)
            most = max(most, found)
    return most


@pytest.fixture
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_carry_only_what_the_result_needs(spark, sf, no_broadcasts):
    rows = _plan(sales.top_customers_by_revenue(spark, sf)).splitlines()
    dealt = [below for above, below in zip(rows, rows[1:]) if "Exchange hashpartitioning(product_id" in above and "unit_price" in below]
    assert dealt and not any("total_amount" in row for row in dealt)


def test_only_orders_of_customers_who_changed_tier_meet_the_changes(spark, sf, no_broadcasts):
    assert "LeftSemi" in _plan(sales.revenue_around_tier_change(spark, sf))


def test_lines_are_dealt_out_once_for_both_histories(spark, sf, no_broadcasts):
    corrected = {s.name: scd2.by_write_time(common.staged(spark, sf, s.staged), s) for s in (CUSTOMERS, PRODUCTS)}
    # by order, product and customer
    assert _shuffles_of_lines(corrections.lines_in_both_histories(spark, sf, corrected, {})) == 3
    assert _shuffles_of_lines(corrections.totals_in_both_histories(spark, sf)) == 4   # and the sums by month


def test_a_built_history_is_read_without_a_shuffle(spark, sf):
    assert "customer_id" not in "".join(row for row in _plan(common.history(spark, sf, CUSTOMERS)).splitlines() if "Exchange" in row)


def test_lines_are_dealt_out_once_for_each_thing_they_are_joined_with(spark, sf):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # by order, product and customer; the customer's tier now needs no more
        assert _shuffles_of_lines(common.sales(spark, sf)) == 3
        assert _shuffles_of_lines(sales.sales_with_tier_now(spark, sf)) == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_load_leaves_the_orders_and_versions_of_earlier_loads_where_they_are(spark, sf, tmp_path, no_broadcasts):
    wh, dates = open_warehouse(spark, sf, str(tmp_path)), common.load_dates(spark, sf)
    for rows in wh._orders_to_load(dates[3], dates[4]):
        assert "Exchange hashpartitioning(order_id" not in _plan(rows)
    dim = common.dimension(spark, sf, CUSTOMERS, dates[3]).localCheckpoint()
    merged = scd2.merge(dim, common.staged(spark, sf, CUSTOMERS.staged), CUSTOMERS, dates[4])
    assert not any("SortMergeJoin" in row and "LeftOuter" in row for row in _plan(merged).splitlines())


def test_lines_of_a_load_wait_for_their_customer_where_they_are(spark, sf, no_broadcasts):
    rows = _plan(common.bound_lines(spark, sf, keep_unmatched=True)).splitlines()
    dealt = [below for above, below in zip(rows, rows[1:]) if "Exchange hashpartitioning(customer_id" in above and "order_date" in below]
    assert dealt and not any("unit_price" in row for row in dealt)


def test_a_step_of_many_loads_has_no_folder_for_each(spark, sf, tmp_path):
    wh, dates = open_warehouse(spark, sf, str(tmp_path)), common.load_dates(spark, sf)
    wh.backfill(dates[5])
    step, = (tmp_path / "fact_sales").glob("step=*")
    assert {p.name.split("=")[0] for p in step.iterdir() if p.is_dir()} == {"order_year"}
    assert wh.fact().select("load_date").distinct().count() > 1


def test_months_without_orders_are_filled_in_without_a_shuffle(spark, sf, tmp_path, no_broadcasts):
    written = []
    store, sales.store = sales.store, lambda rows, *where: written.append(rows) or store(rows, *where)
    try:
        sales.customer_monthly_snapshot(spark, sf, path=str(tmp_path / "months"))
    finally:
        sales.store = store
    above, _, _ = _plan(written[0]).partition("Generate explode")
    assert "Exchange" not in above
