"""Text normalisation used for grouping labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(c) -> Column:
    """Trimmed, lower-cased text; null stays null ('PREMIUM ' and 'Premium' share a label)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))
