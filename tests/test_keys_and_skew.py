"""Dense keys and hot-key splitting against brute-force versions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import facts
from strata.operators.keys import dense_keys
from strata.plans.common import history, staged
from strata.specs import CUSTOMERS, PRODUCTS


def test_dense_keys_match_row_number(spark):
    # includes null and repeated sort values
    rows = [(i % 7 if i % 11 else None, f"x{i % 5}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    got = dense_keys(df, ["a", "b", "c"], after=100, name="k")
    want = df.withColumn("k", F.row_number().over(Window.orderBy(
        F.col("a").asc_nulls_first(), "b", "c")) + 100)
    assert sorted(map(tuple, got.select("k", "a", "b", "c").collect())) == \
        sorted(map(tuple, want.select("k", "a", "b", "c").collect()))


def test_dense_keys_ignore_partitioning(spark):
    df = spark.range(0, 500).withColumn("g", F.col("id") % 13)
    a = dense_keys(df.repartition(1), ["g", "id"]).collect()
    b = dense_keys(df.repartition(9, "id"), ["g", "id"], partitions=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_split_join_equals_plain_join(spark, odd):
    lines = facts.distinct_lines(staged(spark, odd, "staged_order_details"))
    spans = facts.header_spans(staged(spark, odd, "staged_orders"))
    cust = history(spark, odd, CUSTOMERS)
    prod = history(spark, odd, PRODUCTS)
    plain = facts.bind_lines(lines, spans, cust, prod, keep_unmatched=True, rows_per_split=None)
    split = facts.bind_lines(lines, spans, cust, prod, keep_unmatched=True, rows_per_split=50)
    cols = ["order_id", "product_id", "quantity", "unit_price", "load_date", "customer_surrogate_key",
            "product_surrogate_key", "reason"]
    assert sorted(map(tuple, plain.select(cols).collect()), key=repr) == \
        sorted(map(tuple, split.select(cols).collect()), key=repr)


def test_fact_plus_unmatched_equals_lines(spark, odd):
    lines = facts.distinct_lines(staged(spark, odd, "staged_order_details"))
    spans = facts.header_spans(staged(spark, odd, "staged_orders"))
    b = facts.bind_lines(lines, spans, history(spark, odd, CUSTOMERS), history(spark, odd, PRODUCTS),
                         keep_unmatched=True)
    assert b.count() == lines.count()
    assert set(r[0] for r in b.select("reason").distinct().collect()) <= set(facts.REASONS) | {None}


def test_sample_is_exact_and_repeatable(spark, sf):
    from strata.plans.dimensions import sample_change_keys
    a = sorted(r[0] for r in sample_change_keys(spark, sf, n=17, seed=7).collect())
    b = sorted(r[0] for r in sample_change_keys(spark, sf, n=17, seed=7).collect())
    c = sorted(r[0] for r in sample_change_keys(spark, sf, n=17, seed=8).collect())
    assert a == b and len(a) == 17 == len(set(a)) and a != c
    everyone = staged(spark, sf, "staged_customers").select("customer_id").distinct().count()
    assert sample_change_keys(spark, sf, n=10 ** 9).count() == everyone


def test_top_k_per_group_matches_row_number(spark):
    from strata.operators.topk import top_k_per_group
    # one large group and several small ones, with tied values broken by id
    rows = [(0, i, i % 37) for i in range(3000)] + [(g, i, i % 5) for g in range(1, 6) for i in range(g * 3)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 10, spread_by="id", buckets=8)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 10")
    assert sorted(map(tuple, got.select("g", "id", "v", "rank").collect())) == \
        sorted(map(tuple, want.select("g", "id", "v", "rank").collect()))
