"""Zone-free time handling.

Source times are zone-free ``TIMESTAMP_NTZ`` values; the warehouse keeps them as
epoch milliseconds.  Every expression here avoids the session time zone, so a
result never depends on where the job runs (``date_format`` on a zone-free
value does depend on it around daylight-saving gaps, so it is not used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def EPOCH() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """Zone-free timestamp -> epoch milliseconds (bigint); null stays null.

    Built from the calendar fields, which Spark reads without a zone.
    ``timestamp_diff`` is not used: it goes through the session zone and is off
    by an hour for wall-clock times inside a daylight-saving gap.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    millis = F.floor(F.date_part(F.lit("SECOND"), t) * 1000).cast("bigint")
    return days * 86_400_000 + F.hour(t).cast("bigint") * 3_600_000 + F.minute(t).cast("bigint") * 60_000 + millis


def millis_to_ts(ms) -> Column:
    """Epoch milliseconds -> zone-free timestamp."""
    return F.timestamp_add("MILLISECOND", _col(ms), EPOCH())


def _pad(c: Column, n: int) -> Column:
    return F.lpad(c.cast("string"), n, "0")


def year_text(ms) -> Column:
    """Four-digit year of an epoch-millisecond time, e.g. '2025'."""
    return _pad(F.year(millis_to_ts(ms)), 4)


def month_text(ms) -> Column:
    """'yyyy-MM' of an epoch-millisecond time."""
    t = millis_to_ts(ms)
    return F.concat(_pad(F.year(t), 4), F.lit("-"), _pad(F.month(t), 2))


def day_text(ms) -> Column:
    """'yyyy-MM-dd' of an epoch-millisecond time."""
    return F.to_date(millis_to_ts(ms)).cast("string")


def format_seconds(ts) -> Column:
    """Zone-free timestamp -> 'yyyy-MM-dd HH:mm:ss', fractions of a second dropped."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.concat(
        F.to_date(t).cast("string"), F.lit(" "), _pad(F.hour(t), 2), F.lit(":"),
        _pad(F.minute(t), 2), F.lit(":"), _pad(F.floor(F.second(t)), 2)))


def parse_mark_ts(text) -> Column:
    """'yyyy-MM-dd HH:mm:ss' mark text -> zone-free timestamp; a malformed mark is an error."""
    return F.to_timestamp_ntz(_col(text), F.lit("yyyy-MM-dd HH:mm:ss"))


def as_millis(df, column: str) -> Column:
    """A time column of ``df`` as epoch milliseconds, whether stored as a timestamp or already as ms."""
    from pyspark.sql.types import TimestampNTZType, TimestampType
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return epoch_millis(F.col(column))
    return F.col(column).cast("bigint")
