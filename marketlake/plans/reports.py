"""Display tables: query results with prices, caps and changes formatted as text,
and the warehouse integrity report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.formatting import format_compact, format_gain, format_percent, format_usd
from marketlake.operators.quality import check_foreign_key, check_not_null, check_unique
from marketlake.plans import analytics
from marketlake.sources.warehouse import Warehouse


def movers_report(wh: Warehouse, k: int = analytics.TOP_K) -> DataFrame:
    """The newest snapshot's top gainers and top losers, formatted for display."""

    def side(df: DataFrame, label: str, change) -> DataFrame:
        return df.select(
            F.lit(label).alias("side"),
            "position",
            "coin_id",
            "name",
            "symbol",
            format_usd("price_usd").alias("price"),
            change("price_change_pct_24h").alias("change"),
            format_compact("market_cap").alias("market_cap"),
        )

    gainers = side(analytics.top_gainers(wh, k), "gainer", format_gain)
    losers = side(analytics.top_losers(wh, k), "loser", format_percent)
    return gainers.unionByName(losers)


def history_report(wh: Warehouse, coin_id: str | None = None) -> DataFrame:
    """Every stored fact (of one asset, if given) with asset and poll time, formatted for display, by asset and time."""
    rows = analytics.star(wh, analytics.facts_of(wh, coin_id))
    return rows.select(
        "coin_id",
        "name",
        "symbol",
        "timestamp",
        format_usd("price_usd").alias("price"),
        format_compact("market_cap").alias("market_cap"),
        format_percent("price_change_pct_24h").alias("change"),
    ).orderBy("coin_id", "timestamp")


def price_history_page(wh: Warehouse, coin_id: str) -> DataFrame:
    """One asset's page, formatted for display: its summary, then its history, oldest first.

    The summary shows the last history row and the number of rows. An unknown id, or
    one without history, gives no rows.
    """
    rows = analytics.star(wh, analytics.facts_of(wh, coin_id))
    columns = ["name", "timestamp", "price_id", "price_usd", "price_change_pct_24h", "market_cap"]
    last = F.max(F.struct("timestamp", "price_id", *(c for c in columns if c not in ("timestamp", "price_id")))).alias("last")
    summary = rows.agg(last, F.count("*").alias("data_points")).where("data_points > 0").select(F.lit("summary").alias("section"), "last.*", "data_points")
    history = rows.select(F.lit("history").alias("section"), *columns, F.lit(None).cast("long").alias("data_points"))
    return (
        summary.unionByName(history)
        .orderBy(F.desc("section"), "timestamp", "price_id")
        .select(
            "section",
            "name",
            "timestamp",
            format_usd("price_usd").alias("price"),
            format_percent("price_change_pct_24h").alias("change"),
            format_compact("market_cap").alias("market_cap"),
            "data_points",
        )
    )


def rankings_report(wh: Warehouse) -> DataFrame:
    """The cap rankings as a display table with human headings."""
    ranked = analytics.market_cap_rankings(wh)
    return ranked.select(
        F.col("rank").alias("Rank"),
        F.col("coin_id").alias("Coin ID"),
        F.col("name").alias("Name"),
        F.col("symbol").alias("Symbol"),
        format_usd("price_usd").alias("Price (USD)"),
        format_compact("market_cap").alias("Market Cap"),
        format_percent("price_change_pct_24h").alias("24h Change"),
        F.col("last_updated").alias("Last Updated"),
    ).orderBy("Rank")


def summary_report(wh: Warehouse, coin_id: str | None = None) -> DataFrame:
    """Per-asset summary cards: current price, 24h change, cap and number of data points."""
    summary = analytics.coin_summary(wh, coin_id)
    return summary.select(
        "coin_id",
        "name",
        format_usd("price_usd").alias("Current Price"),
        format_percent("price_change_pct_24h").alias("24h Change"),
        format_compact("market_cap").alias("Market Cap"),
        F.col("data_points").alias("Data Points"),
    )


REQUIRED_COLUMNS = {
    "coins": ["coin_key", "coin_id", "symbol", "name"],
    "time_intervals": ["time_key", "timestamp", "date", "hour", "minute", "day", "month", "year"],
    "crypto_prices": ["price_id", "coin_key", "time_key", "price_usd", "collected_at"],
}

UNIQUE_KEYS = [
    ("coins", ["coin_key"]),
    ("coins", ["coin_id"]),
    ("time_intervals", ["time_key"]),
    ("crypto_prices", ["price_id"]),
    ("crypto_prices", ["coin_key", "time_key"]),
]


def warehouse_integrity_report(wh: Warehouse) -> DataFrame:
    """Every violation of the constraints a database would enforce: required values,
    unique keys and foreign keys. A clean warehouse gives no rows."""
    tables = {"coins": wh.coins, "time_intervals": wh.time_intervals, "crypto_prices": wh.crypto_prices}
    parts = [check_not_null(tables[t], t, cols) for t, cols in REQUIRED_COLUMNS.items()]
    parts += [check_unique(tables[t], t, keys) for t, keys in UNIQUE_KEYS]
    parts += [
        check_foreign_key(wh.crypto_prices, "crypto_prices", "coin_key", wh.coins, "coin_key"),
        check_foreign_key(wh.crypto_prices, "crypto_prices", "time_key", wh.time_intervals, "time_key"),
    ]
    return reduce(DataFrame.unionByName, parts)
