"""Column expressions shared by the operators; all run JVM-side."""

from strata.functions.money import line_amount, revenue_sum, units_sum
from strata.functions.text import label
from strata.functions.time import (EPOCH, day_text, epoch_millis, format_seconds, millis_to_ts,
                                   month_text, parse_mark_ts, year_text)

__all__ = ["EPOCH", "day_text", "epoch_millis", "format_seconds", "label", "line_amount",
           "millis_to_ts", "month_text", "parse_mark_ts", "revenue_sum", "units_sum", "year_text"]
