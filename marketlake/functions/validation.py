"""Validation of landed snapshot rows.

A landed row is valid when its id is non-empty after trimming, symbol and name
are present, the price is a finite number, the optional measures are NULL or
numbers, and the poll time is a real ``yyyy-MM-dd HH:mm:ss`` time. Junk never
passes as NULL: a present but unparseable optional measure fails the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.parsing import parse_amount, parse_poll_time

OPTIONAL_MEASURES = ["market_cap", "total_volume", "price_change_percentage_24h"]


def _failures() -> dict[str, Column]:
    def bad_optional(name: str) -> Column:
        return F.col(name).isNotNull() & parse_amount(name).isNull()

    return {
        "id": F.col("id").isNull() | (F.trim(F.col("id")) == ""),
        "symbol": F.col("symbol").isNull(),
        "name": F.col("name").isNull(),
        "current_price": parse_amount("current_price").isNull(),
        "market_cap": bad_optional("market_cap"),
        "total_volume": bad_optional("total_volume"),
        "price_change_percentage_24h": bad_optional("price_change_percentage_24h"),
        "collected_at": parse_poll_time("collected_at").isNull(),
    }


def invalid_reasons() -> Column:
    """Sorted names of the input columns that fail validation; empty when the row is valid."""
    failures = _failures()
    return F.array_compact(
        F.array(*[F.when(failures[name], F.lit(name)) for name in sorted(failures)])
    )


def is_valid() -> Column:
    """True when the landed row passes every check."""
    failures = _failures()
    bad = None
    for cond in failures.values():
        bad = cond if bad is None else (bad | cond)
    return ~bad
