"""Money arithmetic on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.specs import REVENUE


def line_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """quantity * unit_price as an exact decimal; null when either factor is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q * p


def revenue_sum(amount: Column | None = None) -> Column:
    """Sum of line amounts where a null factor adds nothing; decimal(38,2), 0.00 when empty."""
    a = line_amount() if amount is None else amount
    return F.coalesce(F.sum(F.coalesce(a, F.lit(0))), F.lit(0)).cast(REVENUE)


def units_sum(quantity="quantity") -> Column:
    """Sum of quantities with nulls skipped; 0 when there are none."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.coalesce(F.sum(q.cast("bigint")), F.lit(0)).cast("bigint")
