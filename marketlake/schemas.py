"""Schemas of the landed data, the saved API replies and the star-schema warehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Unbounded numerics of the warehouse: 20 integer digits and 18 decimals,
# enough for market caps and sub-cent prices alike.
AMOUNT = DecimalType(38, 18)

# The nine columns of a landed snapshot CSV, in file order.
SNAPSHOT_CSV_COLUMNS = [
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "last_updated",
    "collected_at",
]

MEASURE_COLUMNS = ["current_price", "market_cap", "total_volume", "price_change_percentage_24h"]

# Landed rows exactly as text, plus where and when the file landed.
LANDED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in SNAPSHOT_CSV_COLUMNS]
    + [StructField("source_file", StringType()), StructField("landed_at", TimestampType())]
)

# Landed rows after validation and parsing.
TYPED_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("current_price", AMOUNT),
        StructField("market_cap", AMOUNT),
        StructField("total_volume", AMOUNT),
        StructField("price_change_percentage_24h", AMOUNT),
        StructField("last_updated", TimestampType()),
        StructField("collected_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

PAYLOAD_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("collector", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# The eight fields kept from each asset object of a market-list reply. Numbers
# are read straight into exact decimals; the rest of the object is ignored.
PAYLOAD_ITEM = StructType(
    [
        StructField("id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("current_price", AMOUNT),
        StructField("market_cap", AMOUNT),
        StructField("total_volume", AMOUNT),
        StructField("price_change_percentage_24h", AMOUNT),
        StructField("last_updated", StringType()),
    ]
)
PAYLOAD_BODY = ArrayType(PAYLOAD_ITEM)

COINS_SCHEMA = StructType(
    [
        StructField("coin_key", LongType()),
        StructField("coin_id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

TIME_SCHEMA = StructType(
    [
        StructField("time_key", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("date", DateType()),
        StructField("hour", IntegerType()),
        StructField("minute", IntegerType()),
        StructField("day", IntegerType()),
        StructField("month", IntegerType()),
        StructField("year", IntegerType()),
    ]
)

PRICES_SCHEMA = StructType(
    [
        StructField("price_id", LongType()),
        StructField("coin_key", LongType()),
        StructField("time_key", LongType()),
        StructField("price_usd", AMOUNT),
        StructField("market_cap", AMOUNT),
        StructField("volume_24h", AMOUNT),
        StructField("price_change_pct_24h", AMOUNT),
        StructField("collected_at", TimestampType()),
        StructField("snapshot_date", DateType()),
    ]
)

WAREHOUSE_SCHEMAS = {
    "coins": COINS_SCHEMA,
    "time_intervals": TIME_SCHEMA,
    "crypto_prices": PRICES_SCHEMA,
}

# Columns of the inserted-fact listing returned by every load.
INSERTED_FACT_COLUMNS = [
    "coin_id",
    "time_key",
    "price_usd",
    "market_cap",
    "volume_24h",
    "price_change_pct_24h",
    "collected_at",
]
