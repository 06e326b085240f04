"""Stored warehouse loads equal the one-pass queries; reruns change nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators import scd2
from strata.plans import common, dimensions, sales, warehouse
from strata.plans.jobs import open_warehouse
from strata.plans.warehouse import LoadStopped, Warehouse
from strata.specs import CUSTOMERS, FACT_COLUMNS, FACT_SCHEMA, PRODUCTS


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_loads_rerun_and_backfill(spark, sf):
    dates = common.load_dates(spark, sf)
    upto = dates[5]
    wh = open_warehouse(spark, sf, tempfile.mkdtemp(prefix="strata-wh-"))
    wh.initial_load()
    for d in dates[1:5]:
        wh.daily_load(d)
    try:
        wh.daily_load(upto, stop_after="dim_products")
    except LoadStopped:
        pass
    assert upto not in wh.completed_loads()
    wh.daily_load(upto)
    wh.daily_load(upto)  # rerun of the latest load

    one = common.bound_lines(spark, sf, through=upto)
    assert _rows(wh.fact()) == _rows(one.select(*FACT_COLUMNS))
    for spec in (CUSTOMERS, PRODUCTS):
        assert _rows(wh.dimension(spec, upto)) == _rows(common.dimension(spark, sf, spec, upto))

    other = open_warehouse(spark, sf, tempfile.mkdtemp(prefix="strata-wh-"))
    other.backfill(upto)
    assert _rows(other.fact()) == _rows(wh.fact())
    assert _rows(other.dimension(CUSTOMERS, upto)) == _rows(wh.dimension(CUSTOMERS, upto))


def test_each_load_fact_equals_incremental_query(spark, sf):
    dates = common.load_dates(spark, sf)
    target = dates[3]
    wh = open_warehouse(spark, sf, tempfile.mkdtemp(prefix="strata-wh-"))
    wh.backfill(dates[2])
    wh.catch_up(target)
    stored = wh.fact().where(F.col("load_date") == target)
    query = common.bound_lines(spark, sf, only_load=target).select(*FACT_COLUMNS)
    assert _rows(stored) == _rows(query)


def test_rerun_latest_load_after_backfill(spark, sf):
    dates = common.load_dates(spark, sf)
    target = dates[4]
    wh = open_warehouse(spark, sf, tempfile.mkdtemp(prefix="strata-wh-"))
    wh.backfill(target)
    before = _rows(wh.fact())
    wh.daily_load(target)  # the backfill wrote no snapshot for the load before; start from an earlier one
    assert _rows(wh.fact()) == before
    assert _rows(wh.dimension(CUSTOMERS, target)) == _rows(common.dimension(spark, sf, CUSTOMERS, target))


def test_rerun_reports_what_it_replaced(spark, sf):
    dates = common.load_dates(spark, sf)
    wh = open_warehouse(spark, sf, tempfile.mkdtemp(prefix="strata-wh-"))
    wh.initial_load()
    try:
        wh.daily_load(dates[1], stop_after="dim_customers")
    except LoadStopped:
        pass
    counts = wh.daily_load(dates[1])
    assert counts["replaced_dim_customers"] == 1 and counts["replaced_completed"] == 0
    assert counts["replaced_fact_sales"] in (0, 1)


def test_backfill_goes_on_from_its_last_finished_step(spark, sf):
    dates = common.load_dates(spark, sf)[:5]
    wh = open_warehouse(spark, sf, tempfile.mkdtemp(prefix="strata-wh-"))
    wh.backfill(dates[1], loads_per_step=2)
    counts = wh.backfill(dates[4], loads_per_step=2)  # steps end at the fourth and the fifth load
    assert wh.completed_loads() == dates and wh.last_snapshot(before=dates[4]) == dates[3]
    expected = common.bound_lines(spark, sf, through=dates[4]).select(*FACT_COLUMNS)
    assert _rows(wh.fact()) == _rows(expected)
    assert counts["fact_sales"] == expected.where(F.col("load_date") > dates[1]).count()
    assert _rows(wh.dimension(CUSTOMERS, dates[4])) == _rows(common.dimension(spark, sf, CUSTOMERS, dates[4]))


def test_queries_store_their_tables_side_by_side(spark, sf):
    root, day = tempfile.mkdtemp(prefix="strata-wh-"), common.load_dates(spark, sf)[1]
    history = dimensions.scd2_merge_customers(spark, sf, day, root)
    first = _rows(sales.fact_sales_initial(spark, sf, root))
    later = _rows(sales.fact_sales_incremental(spark, sf, day, root))
    assert _rows(sales.fact_sales_incremental(spark, sf, day, root)) == later
    stored = spark.read.schema(FACT_SCHEMA).parquet(f"{root}/fact_sales").select(*FACT_COLUMNS)
    assert _rows(stored) == sorted(first + later, key=repr)
    assert _rows(history) == _rows(common.dimension(spark, sf, CUSTOMERS, day))


# ---- a small shop, made up for these tests ------------------------------------

DAYS = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]


def _shop(spark, customers=(), orders=(), lines=()):
    """Staged tables: one product; customers (id, tier, written, load), orders (id, customer, date, load), lines (order, quantity, load)."""
    def times(df, *names):
        return df.withColumns({n: F.col(n).cast("timestamp_ntz") for n in names})

    people = spark.createDataFrame([(1, "gold", "2023-01-01", DAYS[0]), *customers], "customer_id long, membership_tier string, last_updated string, load_date string")
    blank = F.lit(None).cast("string")
    return {
        "staged_customers": times(people, "last_updated").select("customer_id", *[blank.alias(c) for c in ("first_name", "last_name", "email", "address")],
                                                                 "membership_tier", "last_updated", "load_date"),
        "staged_products": times(spark.createDataFrame([(7, "Cup", "Home", "2023-01-01", DAYS[0])],
                                                       "product_id long, product_name string, category string, last_updated string, load_date string"), "last_updated")
                           .select("product_id", "product_name", "category", F.lit(5).cast("decimal(10,2)").alias("price"), "last_updated", "load_date"),
        "staged_orders": times(spark.createDataFrame(list(orders), "order_id long, customer_id long, order_date string, load_date string"), "order_date")
                         .select("order_id", "customer_id", "order_date", F.lit(10).cast("decimal(10,2)").alias("total_amount"), "load_date"),
        "staged_order_details": spark.createDataFrame(list(lines), "order_id long, quantity int, load_date string")
                                .select("order_id", F.lit(7).cast("long").alias("product_id"), "quantity", F.lit(5).cast("decimal(10,2)").alias("unit_price"), "load_date"),
    }


LINES = [(1, 1, DAYS[0]), (2, 2, DAYS[1]), (3, 3, DAYS[2])]
ORDERS = [(1, 1, "2023-05-01", DAYS[0]), (3, 1, "2024-01-03", DAYS[2])]


def _placed(wh):
    """Where each line is: its order's year in the fact, or the reason why it waits."""
    found = [(r.order_id, r.order_year) for r in wh.fact().collect()]
    return sorted(found + [(r.order_id, r.reason) for r in wh.unmatched().collect()])


def test_late_files_leave_each_line_in_one_place(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), _shop(spark, orders=ORDERS, lines=LINES), daily_revenue=True)
    wh.initial_load(DAYS[0])
    wh.daily_load(DAYS[1])
    wh.daily_load(DAYS[2])
    assert _placed(wh) == [(1, "2023"), (2, "no_header"), (3, "2024")]
    # the header of order 2 comes late, and that of order 3 is corrected to another year
    late = [*ORDERS[:1], (2, 1, "2024-01-02", DAYS[1]), (3, 1, "2023-12-31", DAYS[2])]
    wh.staged = _shop(spark, orders=late, lines=LINES)
    wh.advance(DAYS[2], wh.last_snapshot(before=DAYS[1]))
    assert _placed(wh) == [(1, "2023"), (2, "2024"), (3, "2023")]
    assert sorted(map(tuple, wh.daily_revenue_totals().select("order_day", "lines").collect())) == [
        ("2023-05-01", 1), ("2023-12-31", 1), ("2024-01-02", 1)]


def test_closed_versions_are_stored_once_and_past_loads_can_be_read(spark, tmp_path):
    people = [(1, "basic", "2024-01-01 12:00:00", DAYS[1]), (2, "gold", "2023-01-01", DAYS[0]), (1, "gold", "2024-01-02 12:00:00", DAYS[2])]
    tables = _shop(spark, people, ORDERS, LINES)
    wh = Warehouse(spark, str(tmp_path), tables)
    for i, day in enumerate(DAYS[:3]):
        wh.daily_load(day)
        newest = wh.steps()[-1].name
        written = spark.read.parquet(f"{tmp_path}/dim_customers/step={newest}")
        assert sorted(r.state for r in written.collect()) == ["closed"] * (i > 0) + ["open"] * 2
    for day in DAYS[:3]:
        want = scd2.build_history(tables["staged_customers"], CUSTOMERS, day).select(*CUSTOMERS.columns)
        assert _rows(wh.dimension(CUSTOMERS, day)) == _rows(want)


def test_a_withdrawn_batch_never_counts(spark, tmp_path):
    people = [(1, "basic", "2024-01-01 12:00:00", DAYS[1])]
    tables = _shop(spark, people, [*ORDERS, (2, 1, "2024-01-02", DAYS[1])], [*LINES, (1, 1, DAYS[1])])
    wh = Warehouse(spark, str(tmp_path), tables)
    wh.backfill(DAYS[2])
    for _ in range(2):
        wh.withdraw(DAYS[1])
        assert _placed(wh) == [(1, "2023"), (3, "2024")]
        assert [r.membership_tier for r in wh.dimension(CUSTOMERS).collect()] == ["gold"]
    again = Warehouse(spark, str(tmp_path), tables)
    again.daily_load(DAYS[3])
    assert _placed(again) == [(1, "2023"), (3, "2024")]


def test_analyses_of_a_stored_warehouse_equal_those_of_staging(spark, sf):
    wh = open_warehouse(spark, sf, tempfile.mkdtemp(prefix="strata-wh-"))
    wh.backfill(common.load_dates(spark, sf)[-1])
    for query in (sales.sales_by_tier_at_sale, sales.sales_by_tier_current, sales.sales_by_price_version, sales.top_products_by_revenue,
                  sales.customer_lifetime_summary, sales.price_change_units_effect, sales.customer_version_at_order,
                  sales.line_price_vs_list, dimensions.tier_changes):
        assert _rows(query(spark, wh)) == _rows(query(spark, sf)), query.__name__
    plan = sales.sales_by_tier_at_sale(spark, wh)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "staged" not in plan


def test_a_load_that_fills_every_task_is_stored_whole(spark, sf, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_TASK", 10)   # the first load is large then, the daily ones are not
    dates = common.load_dates(spark, sf)
    wh = open_warehouse(spark, sf, str(tmp_path / "wh"))
    counts = wh.backfill(dates[4])
    expected = common.bound_lines(spark, sf, through=dates[4]).select(*FACT_COLUMNS)
    assert counts["fact_sales"] == expected.count()
    assert _rows(wh.fact()) == _rows(expected)
