"""Column expressions: parsing of landed text, validation and display formats."""
from marketlake.functions.parsing import (
    calendar_columns,
    hour_bucket,
    key_to_timestamp,
    minute_key,
    parse_amount,
    parse_poll_time,
    parse_provider_time,
)
from marketlake.functions.validation import invalid_reasons

__all__ = [
    "calendar_columns",
    "hour_bucket",
    "invalid_reasons",
    "key_to_timestamp",
    "minute_key",
    "parse_amount",
    "parse_poll_time",
    "parse_provider_time",
]
