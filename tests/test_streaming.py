"""Streaming loads: restarted file streams leave the same tables as one batch pass."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from strata.operators import facts
from strata.plans import common
from strata.plans.warehouse import LINE_COLUMNS, STAGED_NAMES, Warehouse
from strata.specs import CUSTOMERS, FACT_COLUMNS, PRODUCTS


def _land(spark, sf, root, lo, hi):
    for name in STAGED_NAMES:
        rows = common.staged(spark, sf, name).where(F.col("load_date") <= hi)
        if lo is not None:
            rows = rows.where(F.col("load_date") > lo)
        rows.write.mode("append").partitionBy("load_date").parquet(f"{root}/{name}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_each_line_enters_the_fact_with_the_first_load_that_completes_it(spark, odd, tmp_path):
    staged = {n: common.staged(spark, odd, n) for n in STAGED_NAMES}
    wh = Warehouse(spark, str(tmp_path), staged, late_lines=True)
    dates = common.load_dates(spark, odd)
    for end in (dates[0], dates[len(dates) // 2], dates[-1]):
        wh.advance(end, wh.last_snapshot())
    # brute force: every dropped line is tried after each load since its own
    columns = [c for c in FACT_COLUMNS if c != "load_date"]
    lines = common.bound_lines(spark, odd, keep_unmatched=True).cache()
    at_once = lines.where("reason IS NULL").select(*columns, "load_date", F.col("load_date").alias("bound_load"))
    tries = lines.where("reason IS NOT NULL").select(
        *LINE_COLUMNS, F.col("load_date").alias("own_load"), F.explode(F.array(*map(F.lit, dates))).alias("load_date")).where("load_date >= own_load")
    found = facts.bind_lines(tries, facts.header_spans(staged["staged_orders"]), common.history(spark, odd, CUSTOMERS),
                             common.history(spark, odd, PRODUCTS), carry=("own_load",))
    later = (found.groupBy(*LINE_COLUMNS, "own_load").agg(F.min_by(F.struct(*columns), "load_date").alias("row"), F.min("load_date").alias("b"))
                  .select("row.*", "own_load", "b")).cache()
    want = _rows(at_once) + _rows(later)
    assert _rows(wh.fact_with_bound_load().select(*columns, "load_date", "bound_load")) == sorted(want, key=repr)
    assert later.count() > 0
    assert wh.unmatched().count() == lines.count() - len(want)
