"""Parsing of landed text into exact, typed values.

Everything here is a native column expression, so it stays inside whole-stage
code generation; nothing runs as Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import AMOUNT

# Poll times are written by the collectors as local wall-clock text in this form.
POLL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
POLL_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# ISO 8601 date and time; a bare time or date would be completed from the current date.
PROVIDER_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """Exact decimal of a number written plain or in exponent form.

    ``'1.23e-05'`` gives 0.0000123 and ``'1200.0'`` gives 1200. Text that is not
    a finite number (``NaN``, ``-``, empty, junk) gives NULL, and so does a value
    too large for decimal(38,18).
    """
    return _col(c).try_cast(AMOUNT)


def parse_poll_time(c: Column | str) -> Column:
    """The poll time of a landed row, or NULL unless it is a real ``yyyy-MM-dd HH:mm:ss`` time.

    The pattern fixes the shape; the cast (read in the session's UTC zone)
    rejects impossible dates and times such as 2025-02-30 or 24:00:00.
    """
    c = _col(c)
    return F.when(c.rlike(POLL_TIME_PATTERN), c.try_cast("timestamp"))


def parse_provider_time(c: Column | str) -> Column:
    """The provider's ISO 8601 update time with its zone, or NULL if missing or unparseable."""
    c = _col(c)
    return F.when(c.rlike(PROVIDER_TIME_PATTERN), c.try_cast("timestamp"))


def minute_key(ts: Column | str) -> Column:
    """Minute key ``yyyyMMddHHmm`` as a long: 2025-01-01 00:05:09 gives 202501010005."""
    ts = _col(ts)
    return (
        F.year(ts).cast("long") * 100000000
        + F.month(ts) * 1000000
        + F.dayofmonth(ts) * 10000
        + F.hour(ts) * 100
        + F.minute(ts)
    )


def key_to_timestamp(key: Column | str) -> Column:
    """The UTC minute a ``yyyyMMddHHmm`` key stands for."""
    key = _col(key)
    return F.try_make_timestamp(
        (key / 100000000).cast("int"),
        (key / 1000000 % 100).cast("int"),
        (key / 10000 % 100).cast("int"),
        (key / 100 % 100).cast("int"),
        (key % 100).cast("int"),
        F.lit(0),
    )


def hour_bucket(ts: Column | str) -> Column:
    """The clock hour a timestamp falls in."""
    return F.date_trunc("hour", _col(ts))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """The calendar parts the minute dimension stores for a poll time."""
    ts = _col(ts)
    return {
        "date": F.to_date(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }
