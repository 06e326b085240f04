"""Property tests on small generated batches (made-up rows)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import scd2
from strata.operators.audits import scd2_violations
from strata.specs import PRODUCTS, dimension_schema

SCHEMA = ("product_id bigint, product_name string, category string, price decimal(10,2), "
          "last_updated bigint, load_date string")

writes = st.lists(
    st.tuples(st.integers(1, 4),                                  # product
              st.sampled_from(["A", "B", None]),                  # name
              st.sampled_from(["Toys", "toys ", None]),           # category
              st.integers(1, 3),                                  # price
              st.integers(1, 12),                                 # write time
              st.sampled_from(["2024-01-01", "2024-01-02", "2024-01-03"])),
    min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=writes)
def test_batch_by_batch_equals_one_pass(spark, rows):
    from decimal import Decimal
    data = [(p, n, c, Decimal(pr), t * 1000, d) for p, n, c, pr, t, d in rows]
    staged = spark.createDataFrame(data, SCHEMA)
    one = scd2.build_history(staged, PRODUCTS).select(*PRODUCTS.columns)
    dim = None
    for d in ("2024-01-01", "2024-01-02", "2024-01-03"):
        dim = scd2.merge(dim, staged.where(F.col("load_date") == d), PRODUCTS).select(*PRODUCTS.columns)
        dim = spark.createDataFrame(dim.collect(), dimension_schema(PRODUCTS))
    assert sorted(map(tuple, dim.collect())) == sorted(map(tuple, one.collect()))
    assert scd2_violations(one, PRODUCTS).count() == 0
    # every version starts at a write of its own batch that is newer than all earlier batches' writes
    for r in one.collect():
        earlier = [t * 1000 for p, _, _, _, t, d in rows if p == r["product_id"] and d < r["load_date"]]
        assert all(r["effective_date"] > e for e in earlier)
