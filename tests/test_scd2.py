"""SCD2 merge: a hand-worked case, laws, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import facts, scd2
from strata.plans.common import staged
from strata.specs import CUSTOMERS, OPEN_END, dimension_schema

D1, D2 = "2024-01-01", "2024-01-02"
ATTRS = ("first_name", "last_name", "email", "address")


def _dim(spark):
    # made-up customers for the test
    rows = []
    for k in range(1, 5):
        tier = "Premium" if k == 3 else "Basic"
        rows.append((k, k, f"F{k}", f"L{k}", f"c{k}@example.com", "Old St", tier, 1000, OPEN_END, True, D1))
    return spark.createDataFrame(rows, dimension_schema(CUSTOMERS))


def _batch(spark, rows):
    data = [(k, f"F{k}", f"L{k}", f"c{k}@example.com", "Old St", tier, ts, D2) for k, tier, ts in rows]
    return spark.createDataFrame(
        data, "customer_id bigint, first_name string, last_name string, email string, address string, "
              "membership_tier string, last_updated bigint, load_date string")


BATCH = [(1, "Premium", 2000),   # change
         (1, "Platinum", 3000),  # second change in one batch
         (2, "Basic", 1000),     # replay of the stored version
         (3, "Premium", 2000),   # newer but unchanged
         (5, "Basic", 2500)]     # new key


def test_worked_merge(spark):
    got = scd2.merge(_dim(spark), _batch(spark, BATCH), CUSTOMERS).select(
        "surrogate_key", "customer_id", "membership_tier", "effective_date", "expiry_date", "is_active")
    want = [(1, 1, "Basic", 1000, 2000, False), (2, 2, "Basic", 1000, OPEN_END, True),
            (3, 3, "Premium", 1000, 2000, False), (4, 4, "Basic", 1000, OPEN_END, True),
            (5, 1, "Premium", 2000, 3000, False), (6, 1, "Platinum", 3000, OPEN_END, True),
            (7, 3, "Premium", 2000, OPEN_END, True), (8, 5, "Basic", 2500, OPEN_END, True)]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_merging_again_changes_nothing(spark):
    once = scd2.merge(_dim(spark), _batch(spark, BATCH), CUSTOMERS).select(*CUSTOMERS.columns)
    stored = spark.createDataFrame(once.collect(), once.schema)
    twice = scd2.merge(stored, _batch(spark, BATCH), CUSTOMERS).select(*CUSTOMERS.columns)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_null_key_or_time_is_set_aside(spark):
    rows = _batch(spark, [(6, "Basic", 4000)]).unionByName(
        _batch(spark, [(7, "Basic", 4000)]).withColumn("last_updated", F.lit(None).cast("bigint")))
    got = scd2.merge(_dim(spark), rows, CUSTOMERS)
    assert got.where("customer_id = 7").count() == 0
    assert got.where("customer_id = 6").count() == 1
    assert scd2.rejected_writes(rows, CUSTOMERS).count() == 1


def test_point_in_time_lookups(spark):
    dim = scd2.merge(_dim(spark), _batch(spark, BATCH), CUSTOMERS)
    cv = facts.version_lookup(dim, "customer_id", "c_", {})
    probes = spark.createDataFrame([(1, 1999), (1, 2000), (1, 3000), (1, 999), (5, 2000), (9, 2000)],
                                   "customer_id bigint, t bigint").withColumn("load_date", F.lit(D2))
    cond = facts._valid_then("c_", F.col("customer_id"), F.col("t"), F.col("load_date"))
    got = {(r["customer_id"], r["t"]): r["c_sk"] for r in probes.join(cv, cond, "left").collect()}
    assert got == {(1, 1999): 1, (1, 2000): 5, (1, 3000): 6, (1, 999): None, (5, 2000): None, (9, 2000): None}


def test_daily_merges_equal_one_pass(spark, sf):
    rows = staged(spark, sf, "staged_customers")
    dates = [r[0] for r in rows.select("load_date").distinct().orderBy("load_date").limit(8).collect()]
    through = dates[-1]
    dim = None
    for d in dates[:5]:
        dim = scd2.merge(dim, rows.where(F.col("load_date") == d), CUSTOMERS).select(*CUSTOMERS.columns)
        dim = spark.createDataFrame(dim.collect(), dimension_schema(CUSTOMERS))
    # the remaining batches in one call
    dim = scd2.merge(dim, rows, CUSTOMERS, through=through).select(*CUSTOMERS.columns)
    one = scd2.build_history(rows, CUSTOMERS, through).select(*CUSTOMERS.columns)
    assert sorted(map(tuple, dim.collect())) == sorted(map(tuple, one.collect()))


def test_keys_ignore_input_partitioning(spark, sf):
    rows = staged(spark, sf, "staged_customers")
    a = scd2.build_history(rows.repartition(1), CUSTOMERS).select(*CUSTOMERS.columns)
    b = scd2.build_history(rows.repartition(7, "email"), CUSTOMERS).select(*CUSTOMERS.columns)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_history_is_well_formed(spark, odd):
    from strata.operators.audits import scd2_violations
    dim = scd2.build_history(staged(spark, odd, "staged_customers"), CUSTOMERS).select(*CUSTOMERS.columns)
    assert scd2_violations(dim, CUSTOMERS).count() == 0


def test_audit_finds_broken_chains(spark):
    rows = [(1, 1, "a", "b", "c", "d", "Basic", 1000, 3000, False, D1),
            (1, 1, "a", "b", "c", "d", "Basic", 2000, OPEN_END, True, D1),   # repeated key, overlap
            (3, 2, "a", "b", "c", "d", "Basic", 1000, 1500, False, D1),
            (4, 2, "a", "b", "c", "d", "Basic", 2000, OPEN_END, False, D1)]  # gap, no active row
    from strata.operators.audits import scd2_violations
    got = sorted((r["kind"], r["customer_id"], r["surrogate_key"])
                 for r in scd2_violations(spark.createDataFrame(rows, dimension_schema(CUSTOMERS)), CUSTOMERS).collect())
    assert ("duplicate_surrogate_key", None, 1) in got
    assert ("overlap", 1, 1) in got
    assert ("gap", 2, 4) in got
    assert ("active_count", 2, None) in got


def test_skip_unchanged_keeps_open_version(spark):
    got = scd2.merge(_dim(spark), _batch(spark, BATCH), CUSTOMERS, skip_unchanged=True).select(
        "surrogate_key", "customer_id", "membership_tier", "effective_date", "expiry_date", "is_active")
    rows = sorted(tuple(r) for r in got.collect())
    assert (3, 3, "Premium", 1000, OPEN_END, True) in rows
    assert (7, 5, "Basic", 2500, OPEN_END, True) in rows
    assert len(rows) == 7


def test_skip_unchanged_collapses_runs_and_null_to_value_is_a_change(spark):
    rows = [(9, "Basic", 1000), (9, "Basic", 2000), (9, "Premium", 3000), (9, "Basic", 4000)]
    batch = _batch(spark, rows).withColumn("load_date", F.lit(D1))
    hist = scd2.build_history(batch, CUSTOMERS, skip_unchanged=True)
    assert [r["effective_date"] for r in hist.orderBy("effective_date").collect()] == [1000, 3000, 4000]
    nulls = _batch(spark, [(8, None, 1000), (8, "Basic", 2000)]).withColumn("load_date", F.lit(D1))
    assert scd2.build_history(nulls, CUSTOMERS, skip_unchanged=True).count() == 2


def test_skipped_rewrites_still_outdate_late_writes_when_merged_daily(spark):
    days = [_batch(spark, [(9, tier, at)]).withColumn("load_date", F.lit(day))
            for tier, at, day in (("Basic", 1000, "2024-02-01"), ("Basic", 3000, "2024-02-02"), ("Premium", 2000, "2024-02-03"))]
    dim, before = None, None
    for day in days:
        seen = None if before is None else scd2.newest_writes(before, CUSTOMERS)
        dim = scd2.merge(dim, day, CUSTOMERS, skip_unchanged=True, seen=seen).select(*CUSTOMERS.columns)
        before = day if before is None else before.unionByName(day)
    one = scd2.build_history(before, CUSTOMERS, skip_unchanged=True).select(*CUSTOMERS.columns)
    assert list(map(tuple, dim.collect())) == list(map(tuple, one.collect()))
    assert [r["effective_date"] for r in one.collect()] == [1000]
