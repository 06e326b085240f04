"""The sorted lookup of versions against a plain search, and against the join that it replaces."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.operators import facts
from strata.operators.asof import last_version
from strata.plans import common
from strata.specs import CUSTOMERS, PRODUCTS


def test_last_version_equals_a_plain_search(spark):
    rng = random.Random(3)
    versions = [("many", t, f"v{t}") for t in rng.sample(range(100_000), 10_000)] + [("few", t, f"v{t}") for t in (5, 50, 50)] + [(None, 1, "x")]
    events = [(i, rng.choice(["many", "many", "few", "none", None]), rng.choice([None, 3, 50, rng.randrange(100_000)])) for i in range(3000)]
    e = spark.createDataFrame(events, "id long, k string, t long")
    v = spark.createDataFrame(versions, "key string, start long, label string")
    got = last_version(e, v, (F.col("k"), F.col("key")), (F.col("t"), F.col("start")), "found").collect()

    def plain(k, t):
        return max((s for key, s, _ in versions if key == k and key is not None and t is not None and s <= t), default=None)

    assert {r.id: r.found and r.found.start for r in got} == {i: plain(k, t) for i, k, t in events} and len(got) == len(events)


@pytest.mark.parametrize("as_of_load", [True, False])
def test_long_histories_give_the_same_fact(spark, odd, as_of_load):
    lines, heads = (common.staged(spark, odd, n) for n in ("staged_order_details", "staged_orders"))
    dims = {s.key: common.history(spark, odd, s).checkpoint() for s in (CUSTOMERS, PRODUCTS)}
    found = [facts.bind_lines(facts.distinct_lines(lines), facts.header_spans(heads), dims["customer_id"], dims["product_id"],
                              keep_unmatched=True, as_of_load=as_of_load, long=long)
             for long in (None, {key: facts.long_histories(dim, key, 1) for key, dim in dims.items()})]
    plain, sorted_together = (sorted(map(tuple, f.collect()), key=repr) for f in found)
    assert plain == sorted_together
