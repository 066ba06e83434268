"""Validation, typing and deduplication of landed snapshot rows.

Landed rows arrive as text. They are validated once, parsed into exact types,
and reduced to one fact candidate per asset and minute. The reduction is a
partial (map-side) aggregation on ``(id, minute)``: repeated files, restarts
and many ticker rows per minute for one asset collapse before the shuffle, and
no group is larger than the rows of one asset in one minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.parsing import minute_key, parse_amount, parse_poll_time, parse_provider_time
from marketlake.functions.validation import invalid_reasons, is_valid
from marketlake.schemas import LANDED_SCHEMA, MEASURE_COLUMNS

RAW_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]


def with_reasons(raw: DataFrame) -> DataFrame:
    """Landed text rows with ``reasons``: the sorted names of the columns that fail validation."""
    return raw.withColumn("reasons", invalid_reasons())


def invalid_rows(raw: DataFrame) -> DataFrame:
    """Every landed row that fails validation, unchanged, with its reasons (repeats kept)."""
    return with_reasons(raw).where(F.size("reasons") > 0)


def marked_rows(raw: DataFrame) -> DataFrame:
    """Every landed row parsed like :func:`typed_rows`, invalid rows kept with ``id`` and
    ``collected_at`` set to NULL and their original text (with reasons) in ``invalid``.

    One pass can then both reduce the valid rows and set the invalid ones
    aside: grouped by ``invalid`` as well, invalid rows fall into NULL-key
    groups that keep their text and a repeat count.
    """
    valid = is_valid()
    extra = [c for c in raw.columns if c not in RAW_COLUMNS]
    original = F.struct(*[F.col(c) for c in raw.columns], invalid_reasons().alias("reasons"))
    return raw.select(
        F.when(~valid, original).alias("invalid"),
        F.when(valid, F.col("id")).alias("id"),
        "symbol",
        "name",
        *[parse_amount(c).alias(c) for c in MEASURE_COLUMNS],
        parse_provider_time("last_updated").alias("last_updated"),
        F.when(valid, parse_poll_time("collected_at")).alias("collected_at"),
        *[c for c in ("source_file", "landed_at") if c in raw.columns],
        *extra,
    )


def typed_rows(raw: DataFrame) -> DataFrame:
    """Valid landed rows parsed into exact types (repeats kept).

    Prices and amounts become decimal(38,18) exactly as written ('1.23e-05' is
    0.0000123), the provider time is parsed from ISO 8601 with its zone (NULL if
    unparseable), and the poll time is read as UTC.
    """
    extra = [c for c in raw.columns if c not in RAW_COLUMNS]
    return raw.where(is_valid()).select(
        "id",
        "symbol",
        "name",
        *[parse_amount(c).alias(c) for c in MEASURE_COLUMNS],
        parse_provider_time("last_updated").alias("last_updated"),
        parse_poll_time("collected_at").alias("collected_at"),
        *[c for c in ("source_file", "landed_at") if c in raw.columns],
        *extra,
    )


MEASURES_IN_ORDER = [
    ("last_updated", "last_updated"),
    ("current_price", "price_usd"),
    ("market_cap", "market_cap"),
    ("total_volume", "volume_24h"),
    ("price_change_percentage_24h", "price_change_pct_24h"),
]


def first_row_key(first_by_landing: bool = False) -> Column:
    """Struct whose minimum is the row kept for an asset and minute.

    The first row by poll time, then provider time, then price, cap, volume and
    change, NULLs last (a NULL-flag field precedes each nullable value). The
    struct holds the values themselves, so the minimum is also the payload. A
    streaming load puts the landing time in front, so the file that landed
    first for a minute wins.
    """
    fields = [F.col("landed_at").alias("landed_at")] if first_by_landing else []
    fields.append(F.col("collected_at").alias("collected_at"))
    for column, _ in MEASURES_IN_ORDER:
        if column != "current_price":
            fields.append(F.col(column).isNull().alias(f"{column}_missing"))
        fields.append(F.col(column).alias(column))
    return F.struct(*fields)


def fact_candidates(typed: DataFrame, first_by_landing: bool = False, with_dimensions: bool = False) -> DataFrame:
    """One fact candidate per ``(id, time_key)`` from valid typed rows.

    Rows that repeat exactly collapse and the result does not depend on landing
    order (unless ``first_by_landing``); ``rows`` counts the landed rows behind
    each candidate. Rows from :func:`marked_rows` are also grouped by their
    ``invalid`` text, so invalid rows survive as NULL-key groups.
    With ``with_dimensions`` the candidate
    also carries what the two dimensions need from the same pass:
    ``name_row`` (the earliest ``(collected_at, symbol, name)`` of the id in
    this minute) and ``minute_first`` (the earliest poll time of the minute),
    both taken from the earliest landing first when ``first_by_landing``.
    """
    keyed = typed.withColumn("time_key", minute_key("collected_at"))
    keys = ["id", "time_key"] + (["invalid"] if "invalid" in typed.columns else [])
    aggs = [F.min(first_row_key(first_by_landing)).alias("first"), F.count(F.lit(1)).alias("rows")]
    if with_dimensions:
        # With landing order, the file that landed first also decides the frozen
        # name and the minute's timestamp, so grouping several landings into one
        # micro-batch gives the same warehouse as loading them one by one.
        first = [F.col("landed_at").alias("landed_at")] if first_by_landing else []
        aggs.append(F.min(F.struct(*first, "collected_at", "symbol", "name")).alias("name_row"))
    grouped = keyed.groupBy(*keys).agg(*aggs)
    columns = [
        *keys,
        "rows",
        F.col("first.collected_at").alias("collected_at"),
        *[F.col(f"first.{column}").alias(name) for column, name in MEASURES_IN_ORDER],
    ]
    if with_dimensions:
        # The kept row's key begins with these times, so they are the earliest.
        times = ["landed_at", "collected_at"] if first_by_landing else ["collected_at"]
        columns += ["name_row", F.struct(*[F.col(f"first.{t}").alias(t) for t in times]).alias("minute_first")]
    return grouped.select(*columns)


def minute_rows(minutes: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Minute-dimension rows (``time_key``, ``timestamp`` and calendar parts) from one poll time per minute."""
    from marketlake.functions.parsing import calendar_columns

    ts = F.col(ts_col)
    parts = calendar_columns(ts)
    return minutes.select(
        "time_key",
        ts.alias("timestamp"),
        *[expr.alias(name) for name, expr in parts.items()],
    )


def time_dimension(typed: DataFrame) -> DataFrame:
    """One row per minute holding at least one valid landed row, stamped with its earliest poll time."""
    firsts = (
        typed.groupBy(minute_key("collected_at").alias("time_key"))
        .agg(F.min("collected_at").alias("timestamp"))
    )
    return minute_rows(firsts)


def first_names(typed: DataFrame) -> DataFrame:
    """Per id, the symbol and name of its earliest row by ``(collected_at, symbol, name)``, in binary text order."""
    return (
        typed.groupBy("id")
        .agg(F.min(F.struct("collected_at", "symbol", "name")).alias("first"))
        .select(
            F.col("id").alias("coin_id"),
            F.col("first.symbol").alias("symbol"),
            F.col("first.name").alias("name"),
            F.col("first.collected_at").alias("first_seen"),
        )
    )
