"""Spark plans against brute-force DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from strata.plans import dimensions, reference_sql, sales
from tests.conftest import duck, duck_rows, rows_of


@pytest.mark.parametrize("folder_fixture", ["sf", "odd"])
def test_customer_history(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = dimensions.scd2_merge_customers(spark, folder)
    want = duck_rows(duck(folder), reference_sql.CUSTOMER_HISTORY_SQL, got.columns)
    assert rows_of(got) == want


@pytest.mark.parametrize("folder_fixture", ["sf", "odd"])
def test_product_history(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = dimensions.scd2_merge_products(spark, folder)
    want = duck_rows(duck(folder), reference_sql.PRODUCT_HISTORY_SQL, got.columns)
    assert rows_of(got) == want


@pytest.mark.parametrize("folder_fixture", ["sf", "odd"])
def test_sales_by_tier_at_sale(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = sales.sales_by_tier_at_sale(spark, folder)
    want = duck_rows(duck(folder), reference_sql.SALES_BY_TIER_AT_SALE_SQL, got.columns)
    assert rows_of(got) == want
