"""The forecast of returning customers learns from the past alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans import common, marketing
from strata.plans.warehouse import STAGED_NAMES


def test_forecast_fits_later_orders_and_ignores_later_batches(spark, odd, tmp_path):
    got = marketing.customer_return_probability(spark, odd).cache()
    report = marketing.forecast_quality(got).first()
    assert report.customers == common.dimension(spark, odd, marketing.CUSTOMERS, "2025-04-01").select("customer_id").distinct().count()
    assert abs(report.forecast - report.returned) < 0.1
    assert report.forecast_of_returned > report.forecast_of_others

    for name in STAGED_NAMES:
        common.staged(spark, odd, name).where(F.col("load_date") <= "2025-04-01").write.parquet(f"{tmp_path}/{name}.parquet")
    past = marketing.customer_return_probability(spark, str(tmp_path))
    columns = ["customer_id", "return_probability"]
    assert sorted(past.select(columns).collect()) == sorted(got.select(columns).collect())
