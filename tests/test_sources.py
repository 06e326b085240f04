"""Staging, landing, marks and JDBC round trips."""

from __future__ import annotations

import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.sources import ingest
from strata.sources import marks as mk
from strata.session import path_exists
from strata.sources.ingest import not_landed_before
from strata.sources.staging import add_partition, batch_folder, create_staging_table, land, read_landed, rows_digest
from strata.specs import STAGED_SCHEMAS, SOURCE_BY_NAME, TRACKING_SCHEMA


def _orders(spark, rows):
    return spark.createDataFrame(rows, STAGED_SCHEMAS["staged_orders"])


def _ts(s):
    from datetime import datetime
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


ROWS = [(1, 10, _ts("2024-05-01 10:00:00"), Decimal("99999999.99"), "2024-05-02"),
        (2, None, _ts("2060-01-01 00:00:00"), None, "2024-05-02"),
        (2, None, _ts("2060-01-01 00:00:00"), None, "2024-05-02")]


def test_land_snapshot_then_increment_round_trip(spark):
    root = tempfile.mkdtemp(prefix="strata-land-")
    df = _orders(spark, ROWS)
    land(df, root, "staged_orders", "2024-05-02", "snapshot")
    land(df, root, "staged_orders", "2024-05-02", "increment")  # same batch again: unchanged
    back = read_landed(spark, root, "staged_orders", "2024-05-02", STAGED_SCHEMAS["staged_orders"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)
    extra = _orders(spark, [(3, 11, _ts("2024-05-01 11:00:00"), Decimal("1.00"), "2024-05-02")])
    land(extra, root, "staged_orders", "2024-05-02", "increment")
    assert read_landed(spark, root, "staged_orders", "2024-05-02", STAGED_SCHEMAS["staged_orders"]).count() == 4
    land(extra, root, "staged_orders", "2024-05-02", "snapshot")
    assert read_landed(spark, root, "staged_orders", "2024-05-02", STAGED_SCHEMAS["staged_orders"]).count() == 1


def test_register_partitions_repeatably(spark):
    root = tempfile.mkdtemp(prefix="strata-reg-")
    name = f"staging_orders_{uuid.uuid4().hex[:8]}"
    schema = STAGED_SCHEMAS["staged_orders"]
    for d in ("2024-05-02", "2024-05-03"):
        land(_orders(spark, ROWS).withColumn("load_date", F.lit(d)), root, "staged_orders", d, "snapshot")
    create_staging_table(spark, name, schema, f"{root}/staged_orders")
    add_partition(spark, name, "2024-05-02", batch_folder(root, "staged_orders", "2024-05-02"))
    add_partition(spark, name, "2024-05-02", batch_folder(root, "staged_orders", "2024-05-02"))
    assert spark.table(name).count() == 3
    add_partition(spark, name, "2024-05-03", batch_folder(root, "staged_orders", "2024-05-03"))
    t = spark.table(name)
    assert dict(t.groupBy("load_date").count().collect()) == {"2024-05-02": 3, "2024-05-03": 3}
    assert dict(t.dtypes)["load_date"] == "string"


def test_marks_compare_by_type(spark):
    tracking = spark.createDataFrame([("order_details", "9", "2024-01-01"), ("returns", None, "2024-01-01"),
                                      ("customers", "2024-01-01 00:00:00", "2024-01-01")], TRACKING_SCHEMA)
    old = mk.lookup_marks(tracking)
    got = {r["table_name"]: (r["last_value"], r["is_default"]) for r in old.collect()}
    assert got == {"order_details": ("9", False), "customers": ("2024-01-01 00:00:00", False),
                   "products": ("1970-01-01 00:00:00", True), "orders": ("1970-01-01 00:00:00", True)}
    batch = spark.createDataFrame([("order_details", "10"), ("customers", None), ("orders", "2024-02-01 00:00:00")],
                                  "table_name string, batch_value string")
    new = {r["table_name"]: r["last_value"] for r in mk.advance(old, batch, "2024-02-02").collect()}
    assert new["order_details"] == "10"               # numbers, not text
    assert new["customers"] == "2024-01-01 00:00:00"  # empty batch keeps the mark
    assert new["orders"] == "2024-02-01 00:00:00"


def test_unreadable_tracking_table_fails(spark):
    from strata.sources.staging import read_tracking
    with pytest.raises(Exception):
        mk.lookup_marks(read_tracking(spark, tempfile.mkdtemp(prefix="strata-none-"))).collect()


def test_extract_by_mark(spark):
    df = spark.createDataFrame([(1, _ts("2024-01-01 00:00:00")), (2, _ts("2024-01-01 00:00:01")),
                                (3, _ts("2024-01-02 00:00:00")), (4, None)], "customer_id bigint, last_updated timestamp_ntz")
    t = SOURCE_BY_NAME["customers"]
    got = sorted(r[0] for r in ingest.extract_increment(df, t, "2024-01-01 00:00:00", "2024-01-02").collect())
    assert got == [2]
    got = sorted(r[0] for r in ingest.extract_increment(df, t, "2024-01-01 00:00:00", "2024-01-02", 1).collect())
    assert got == [1, 2]
    with pytest.raises(ValueError):
        ingest.extract_increment(df, SOURCE_BY_NAME["order_details"], "2024-01-01", "2024-01-02")


def test_add_many_partitions_at_once(spark):
    from strata.sources.staging import add_partitions
    root = tempfile.mkdtemp(prefix="strata-many-")
    name = f"staging_orders_{uuid.uuid4().hex[:8]}"
    dates = [f"2024-05-{d:02d}" for d in range(1, 8)]
    for d in dates:
        land(_orders(spark, ROWS[:1]).withColumn("load_date", F.lit(d)), root, "staged_orders", d, "snapshot")
    create_staging_table(spark, name, STAGED_SCHEMAS["staged_orders"], f"{root}/staged_orders")
    folders = [(d, batch_folder(root, "staged_orders", d)) for d in dates]
    add_partitions(spark, name, folders, chunk=3)
    add_partitions(spark, name, folders, chunk=3)
    assert spark.table(name).count() == len(dates)


def test_equal_rows_of_another_increment_are_added_once(spark, tmp_path):
    def land_one(values, **options):
        land(spark.createDataFrame([(v,) for v in values], "v int"), str(tmp_path), "t", "2024-01-01", "increment", **options)
        return sorted(r.v for r in spark.read.parquet(f"{tmp_path}/t/load_date=2024-01-01").collect())

    assert land_one([1]) == [1]
    assert land_one([1, 2]) == [1, 1, 2]
    assert land_one([2, 1]) == [1, 1, 2]
    assert land_one([1], batch="retry-2") == [1, 1, 1, 2]


def test_snapshot_is_computed_once(spark, tmp_path):
    fresh = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    path = land(spark.range(5).withColumn("made_up", fresh()), str(tmp_path), "t", "2025-01-01", "snapshot")
    assert path_exists(spark, f"{path}/_batch-{rows_digest(spark.read.parquet(path))}/_SUCCESS")


def test_only_rows_of_changed_id_ranges_are_compared(spark, tmp_path):
    table, root = SOURCE_BY_NAME["order_details"], str(tmp_path)
    # made-up lines; the import of the second day finds a changed, a late and a new one
    old = spark.range(0, 50_000, 100).selectExpr("id AS order_id", "id + 1 AS product_id", "1 AS quantity")
    land(old, root, table.staged, "2025-01-01", "snapshot")
    more = spark.createDataFrame([(300, 7, 1), (305, 8, None), (50_000, 9, 2)], "order_id long, product_id long, quantity int")
    found = not_landed_before(old.where("order_id <> 300").unionByName(more), table, root, "2025-01-02")
    assert sorted(r[0] for r in found.collect()) == [300, 305, 50_000]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    assert not_landed_before(old, table, root, "2025-01-02").isEmpty()
