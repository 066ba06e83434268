"""Hourly views of the market: each asset's share of it, each asset's risk and one index of all.

Facts are reduced to one row per asset and hour before anything is joined or
ordered, so an asset polled every few seconds costs no more than another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.parsing import hour_bucket
from marketlake.sources.warehouse import Warehouse

INDEX_MEMBERS = 50
INDEX_START = 100.0


def last_of_hour(wh: Warehouse, value: str, where: Column) -> DataFrame:
    """Each asset's last ``value`` of every clock hour (coin_id, name, coin_key, hour, value), among facts that satisfy ``where``.

    The last fact has the newest poll time, then the highest ``price_id``. Facts
    without an asset or minute row don't count.
    """
    facts = wh.crypto_prices.where(where).select("coin_key", "time_key", "price_id", value)
    timed = facts.join(wh.time_intervals.select("time_key", "timestamp"), "time_key")
    last = F.max(F.struct("timestamp", "price_id", value)).alias("last")
    hourly = timed.groupBy("coin_key", hour_bucket("timestamp").alias("hour")).agg(last)
    named = hourly.join(wh.coins.select("coin_key", "coin_id", "name"), "coin_key")
    return named.select("coin_id", "name", "coin_key", "hour", F.col(f"last.{value}").alias(value))


def market_dominance(wh: Warehouse) -> DataFrame:
    """Each asset's market cap per hour beside the total of all assets, and its share in percent.

    An asset without a known cap in an hour is left out there; nothing is carried over.
    """
    caps = last_of_hour(wh, "market_cap", F.col("market_cap").isNotNull())
    total = F.sum(F.col("market_cap").cast("double")).over(Window.partitionBy("hour"))
    share = F.try_divide(100 * F.col("market_cap").cast("double"), F.col("total_market_cap"))
    return caps.withColumn("total_market_cap", total).select("coin_id", "name", "hour", "market_cap", "total_market_cap", share.alias("share_pct"))


def hourly_returns(closes: DataFrame) -> DataFrame:
    """Add ``return``, the logarithm of close / close of the clock hour before, NULL where that hour has none."""
    by_hour = Window.partitionBy("coin_key").orderBy("hour")
    adjacent = F.lag("hour").over(by_hour) == F.col("hour") - F.expr("INTERVAL 1 HOUR")
    return closes.withColumn("return", F.when(adjacent, F.log(F.col("close") / F.lag("close").over(by_hour))))


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation over rows with both values; NULL below two of them or if one doesn't vary."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    x, y = F.when(both, F.col(x)), F.when(both, F.col(y))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def asset_risk_report(wh: Warehouse, reference: str) -> DataFrame:
    """Per asset: hours with a price, hourly volatility, deepest fall from a peak in percent, and correlation with ``reference``.

    Returns are taken between neighbouring hours only; hours without facts are not
    filled. An asset whose price never fell has a fall of 0.
    """
    closes = last_of_hour(wh, "price_usd", F.col("price_usd") > 0).withColumn("close", F.col("price_usd").cast("double"))
    so_far = Window.partitionBy("coin_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hourly = hourly_returns(closes).withColumn("fall", 100 * (1 - F.col("close") / F.max("close").over(so_far)))
    market = hourly_returns(closes.where(F.col("coin_id") == F.lit(reference))).select("hour", F.col("return").alias("market_return"))
    return (
        hourly.join(market, "hour", "left")
        .groupBy("coin_key", "coin_id", "name")
        .agg(
            F.count("*").alias("hours"),
            F.stddev_samp("return").alias("volatility"),
            F.max("fall").alias("max_drawdown_pct"),
            _correlation("return", "market_return").alias("correlation"),
        )
        .drop("coin_key")
    )


def _hourly_closes(wh: Warehouse) -> DataFrame:
    """Price and cap of each asset's last fact of every clock hour (coin_id, hour, price, cap)."""
    facts = wh.crypto_prices.where(F.col("price_usd") > 0).select("coin_key", "time_key", "price_id", "price_usd", "market_cap")
    timed = facts.join(wh.time_intervals.select("time_key", "timestamp"), "time_key")
    last = F.max(F.struct("timestamp", "price_id", "price_usd", "market_cap")).alias("last")
    hourly = timed.groupBy("coin_key", hour_bucket("timestamp").alias("hour")).agg(last)
    # An asset stored under two keys still has one close.
    closes = hourly.join(wh.coins.select("coin_key", "coin_id"), "coin_key").groupBy("coin_id", "hour").agg(F.max("last").alias("last"))
    return closes.select("coin_id", "hour", F.col("last.price_usd").cast("double").alias("price"), F.col("last.market_cap").alias("cap"))


def market_index(wh: Warehouse, members: int = INDEX_MEMBERS) -> DataFrame:
    """The market as one price per hour, starting at 100: (hour, members, index_value).

    Every hour moves the index by the mean price change since the hour before that has
    data, weighted by the caps of that earlier hour. Only assets with a price in both
    hours count, and of these the ``members`` largest, so listings and delistings don't
    move it. An hour without such assets leaves it unchanged.
    """
    closes = _hourly_closes(wh)
    # One row per hour of the whole history: few enough to be ordered in one task.
    in_order = Window.orderBy("hour")
    hours = closes.select("hour").distinct().withColumn("hour_before", F.lag("hour").over(in_order))
    own = Window.partitionBy("coin_id").orderBy("hour")
    moves = closes.select("coin_id", "hour", "price", *(F.lag(c).over(own).alias(f"{c}_before") for c in ("hour", "price", "cap")))
    largest = Window.partitionBy("hour").orderBy(F.desc("cap_before"), "coin_id")
    chosen = (
        moves.where(F.col("cap_before") > 0)
        .join(hours, ["hour", "hour_before"])
        .withColumn("place", F.row_number().over(largest))
        .where(F.col("place") <= members)
    )
    weight = F.col("cap_before").cast("double")
    change = F.sum(weight * F.col("price") / F.col("price_before")) / F.sum(weight)
    changes = chosen.groupBy("hour").agg(F.count("*").alias("members"), change.alias("change"))
    value = INDEX_START * F.product(F.coalesce("change", F.lit(1.0))).over(in_order)
    return hours.join(changes, "hour", "left").select("hour", F.coalesce("members", F.lit(0)).alias("members"), value.alias("index_value"))
