"""Telling which rows of a large table another one mentions, without dealing either out.

The mentioned ids are set as bits of a bitmap of 16 bits per id, up to ``MOST_BITS`` (32 MB), which every task gets.
No mentioned row is missed.  A few others share a bit with one (about one in 16, more once the bitmap
has reached its size), so this suits steps that rows too many don't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS = 1 << 15
MOST_BITS = 1 << 28
BITS_PER_ID = 16


def mark_mentioned(rows: DataFrame, column: str, ids: DataFrame, count: int, name: str = "_mentioned") -> DataFrame:
    """Add ``name``: true where the only column of ``ids``, with about ``count`` rows, may hold the row's ``column``."""
    size = min(MOST_BITS, max(LEAST_BITS, count * BITS_PER_ID))
    place = F.pmod(F.xxhash64(F.col(ids.columns[0])), F.lit(size))
    bitmap = (ids.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    own = F.pmod(F.xxhash64(F.col(column)), F.lit(size))
    position = F.bitmap_bit_position(own)
    byte = F.ascii(F.decode(F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1)), "ISO-8859-1"))
    found = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(own) == F.col("_bucket"), "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False)).alias(name))


def only_mentioned(rows: DataFrame, column: str, ids: DataFrame, count: int) -> DataFrame:
    """The rows whose ``column`` ``ids`` may hold (see ``mark_mentioned``)."""
    return mark_mentioned(rows, column, ids, count).where("_mentioned").drop("_mentioned")
