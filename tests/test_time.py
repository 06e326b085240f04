"""Zone-free time handling."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions.time import day_text, epoch_millis, format_seconds, millis_to_ts, month_text, year_text


def test_epoch_millis_inside_daylight_saving_gap(spark):
    # the session runs in America/Los_Angeles, where 02:57 on 2025-03-09 does not exist
    df = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:57:34' AS t, TIMESTAMP_NTZ'1969-12-31 23:59:59' AS u")
    r = df.select(epoch_millis("t").alias("a"), epoch_millis("u").alias("b"),
                  format_seconds("t").alias("f")).first()
    assert r["a"] == 1741489054000
    assert r["b"] == -1000
    assert r["f"] == "2025-03-09 02:57:34"


def test_calendar_text(spark):
    ms = 1740787200000  # 2025-03-01 00:00:00
    r = spark.range(1).select(year_text(F.lit(ms)).alias("y"), month_text(F.lit(ms)).alias("m"),
                              day_text(F.lit(ms)).alias("d"),
                              epoch_millis(millis_to_ts(F.lit(2871763199000))).alias("back")).first()
    assert (r["y"], r["m"], r["d"], r["back"]) == ("2025", "2025-03", "2025-03-01", 2871763199000)
