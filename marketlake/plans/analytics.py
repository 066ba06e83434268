"""Analytics over the star-schema warehouse.

"Latest" has two meanings and they are not interchangeable:

* the newest minute of the whole market (the largest ``time_key`` of any fact)
  drives the movers lists and the latest snapshot;
* each asset's own newest minute drives latest prices and the cap rankings, so
  an asset that left the market list keeps its older values there.

Sort keys are nullable and the order of NULLs is written out everywhere: a
NULL change counts as the largest change and a NULL cap as the largest cap.
Ties are broken by ``coin_id`` and then price, so results are deterministic.

Plans aggregate before they join where they can, read the newest minute as a
scalar subquery (pushed into the fact scan as a filter) and leave the join
strategy to adaptive execution: a dimension is broadcast when its measured size
is under the broadcast threshold, and joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.formatting import coin_label
from marketlake.functions.parsing import key_to_timestamp
from marketlake.operators.ranking import ranked
from marketlake.operators.sequence import previous_value
from marketlake.sources.warehouse import Warehouse

TOP_K = 10
POLL_INTERVAL_MINUTES = 5


def newest_day(wh: Warehouse) -> Column:
    """The newest day with facts. Read from the fact table's partitions, it spares scans all other days."""
    return wh.crypto_prices.agg(F.max("snapshot_date")).scalar()


def newest_minute(wh: Warehouse) -> Column:
    """The newest minute of the whole market: the largest ``time_key`` over all facts."""
    return wh.crypto_prices.where(F.col("snapshot_date") == newest_day(wh)).agg(F.max("time_key")).scalar()


def latest_per_coin(wh: Warehouse) -> DataFrame:
    """Facts at each asset's own largest ``time_key`` (pairs stored twice give two rows)."""
    newest = wh.crypto_prices.groupBy("coin_key").agg(F.max("time_key").alias("time_key"))
    return wh.crypto_prices.join(newest, ["coin_key", "time_key"], "left_semi")


def _with_coin(facts: DataFrame, wh: Warehouse) -> DataFrame:
    return facts.join(wh.coins.select("coin_key", "coin_id", "name", "symbol"), "coin_key")


def _with_time(facts: DataFrame, wh: Warehouse) -> DataFrame:
    return facts.join(wh.time_intervals.select("time_key", "timestamp"), "time_key")


def star(wh: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Facts joined to both dimensions (inner: facts without an asset or a minute row drop out)."""
    facts = wh.crypto_prices if facts is None else facts
    return _with_time(_with_coin(facts, wh), wh)


def facts_of(wh: Warehouse, coin_id: str | None) -> DataFrame:
    """Facts of one asset, its id matched exactly, or all facts without an id."""
    if coin_id is None:
        return wh.crypto_prices
    return wh.crypto_prices.join(wh.coins.where(F.col("coin_id") == F.lit(coin_id)).select("coin_key"), "coin_key", "left_semi")


def _latest_rows(wh: Warehouse) -> DataFrame:
    rows = star(wh, latest_per_coin(wh))
    return rows.select(
        "coin_id",
        "name",
        "symbol",
        "price_usd",
        "market_cap",
        "price_change_pct_24h",
        F.col("timestamp").alias("last_updated"),
    )


def latest_prices(wh: Warehouse) -> DataFrame:
    """Every asset's newest stored price, cap and 24h change with its poll time, by name."""
    return _latest_rows(wh).orderBy("name", "coin_id", "price_usd")


def latest_snapshot(wh: Warehouse) -> DataFrame:
    """Facts of the newest minute of the whole market."""
    return wh.crypto_prices.where((F.col("snapshot_date") == newest_day(wh)) & (F.col("time_key") == newest_minute(wh)))


def latest_snapshot_rows(wh: Warehouse) -> DataFrame:
    """All stored rows of the market's newest minute, with asset attributes."""
    return _with_coin(latest_snapshot(wh), wh).select(
        "coin_id",
        "name",
        "symbol",
        "price_usd",
        "market_cap",
        "volume_24h",
        "price_change_pct_24h",
        "collected_at",
    )


MOVER_COLUMNS = ["coin_id", "name", "symbol", "price_usd", "price_change_pct_24h", "market_cap"]


def _ranked_top(df: DataFrame, order: list[Column], k: int, position: str, position_type: str) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast(position_type).alias(position), *df.columns
    ).orderBy(position)


def top_gainers(wh: Warehouse, k: int = TOP_K, skip_nulls: bool = False) -> DataFrame:
    """The ``k`` highest provider 24h changes in the market's newest minute.

    A NULL change counts as the largest, unless ``skip_nulls`` leaves such
    assets out. There is no sign filter.
    """
    rows = _with_coin(latest_snapshot(wh), wh).select(*MOVER_COLUMNS)
    if skip_nulls:
        rows = rows.where(F.col("price_change_pct_24h").isNotNull())
    order = [F.desc_nulls_first("price_change_pct_24h"), F.asc("coin_id"), F.asc("price_usd")]
    return _ranked_top(rows, order, k, "position", "int")


def top_losers(wh: Warehouse, k: int = TOP_K) -> DataFrame:
    """The ``k`` lowest provider 24h changes in the market's newest minute (NULLs count as largest)."""
    rows = _with_coin(latest_snapshot(wh), wh).select(*MOVER_COLUMNS)
    order = [F.asc_nulls_last("price_change_pct_24h"), F.asc("coin_id"), F.asc("price_usd")]
    return _ranked_top(rows, order, k, "position", "int")


def price_history(wh: Warehouse, coin_id: str) -> DataFrame:
    """One asset's full stored history, oldest first.

    The id is matched exactly as a bound value, never spliced into query text,
    so an unknown id or one holding a quote gives no rows and no error.
    """
    coin = wh.coins.where(F.col("coin_id") == F.lit(coin_id))
    facts = wh.crypto_prices.join(coin.select("coin_key", "name", "symbol"), "coin_key")
    return _with_time(facts, wh).select(
        "name", "symbol", "price_usd", "market_cap", "price_change_pct_24h", "timestamp"
    ).orderBy("timestamp", "price_usd")


def cap_order() -> list[Column]:
    """Rank order by cap: largest first with a NULL cap counted largest, then id, then price."""
    return [F.desc_nulls_first("market_cap"), F.asc("coin_id"), F.asc("price_usd")]


def market_cap_rankings(wh: Warehouse) -> DataFrame:
    """Every asset ranked by the cap of its own newest row (a NULL cap ranks first).

    The ranking runs over one row per asset, after the newest rows are found.
    """
    return ranked(_latest_rows(wh), cap_order()).orderBy("rank")


def top_by_cap(wh: Warehouse, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest assets by the cap of their own newest row."""
    latest = _latest_rows(wh)
    return _ranked_top(latest, cap_order(), k, "rank", "long").select(
        "rank", "coin_id", "name", "symbol", "price_usd", "market_cap", "price_change_pct_24h", "last_updated"
    )


def _bucket_average(wh: Warehouse, bucket: Column, bucket_name: str, with_points: bool) -> DataFrame:
    facts = _with_time(wh.crypto_prices.select("coin_key", "time_key", "price_usd"), wh)
    aggs = [F.avg(F.col("price_usd").cast("double")).alias("avg_price_usd")]
    if with_points:
        aggs.append(F.count(F.lit(1)).alias("points"))
    per_bucket = facts.groupBy("coin_key", bucket.alias(bucket_name)).agg(*aggs)
    out = _with_coin(per_bucket, wh)
    cols = ["coin_id", "name", "symbol", bucket_name, "avg_price_usd"] + (["points"] if with_points else [])
    return out.select(*cols).orderBy("name", "coin_id", bucket_name)


def hourly_average_price(wh: Warehouse) -> DataFrame:
    """Unweighted mean stored price per asset and clock hour that has data (no gap filling)."""
    return _bucket_average(wh, F.date_trunc("hour", "timestamp"), "hour", with_points=False)


def daily_average_price(wh: Warehouse) -> DataFrame:
    """Unweighted mean stored price and number of facts per asset and UTC day that has data."""
    return _bucket_average(wh, F.to_date("timestamp"), "day", with_points=True)


def daily_ohlc(wh: Warehouse) -> DataFrame:
    """Per asset and UTC day: first, highest, lowest and last stored price, for candle charts.

    First and last follow the poll time, then ``price_id``. Aggregates combine
    map-side, so a heavily polled asset never forms one large group.
    """
    facts = _with_time(wh.crypto_prices.select("price_id", "coin_key", "time_key", "price_usd"), wh)
    point = F.struct("timestamp", "price_id", "price_usd")
    per_day = facts.groupBy("coin_key", F.to_date("timestamp").alias("day")).agg(
        F.min(point).alias("first"),
        F.max(point).alias("last"),
        F.max("price_usd").alias("high_usd"),
        F.min("price_usd").alias("low_usd"),
        F.count(F.lit(1)).alias("points"),
    )
    return _with_coin(per_day, wh).select(
        "coin_id",
        "name",
        "symbol",
        "day",
        F.col("first.price_usd").alias("open_usd"),
        "high_usd",
        "low_usd",
        F.col("last.price_usd").alias("close_usd"),
        "points",
        F.col("first.timestamp").alias("first_at"),
        F.col("last.timestamp").alias("last_at"),
    ).orderBy("name", "coin_id", "day")


LOOKBACK = "INTERVAL 24 HOURS"


def change_vs_history(wh: Warehouse) -> DataFrame:
    """The provider's 24h change beside the change computed from stored history.

    For every history row the base is the same asset's latest history row at
    or before 24 hours earlier (ties by the higher ``price_id``): an as-of
    join. It runs without a range join: each row also enters as a probe at its
    time minus 24 hours, and a probe takes the latest row before it in its
    (asset, day) window, or from the days before through a one-row-per-day
    table. Rows without history 24 hours back give no row.
    """
    history = _with_time(
        wh.crypto_prices.select("price_id", "coin_key", "time_key", "price_usd", "price_change_pct_24h"), wh
    ).join(wh.coins.select("coin_key"), "coin_key", "left_semi")
    me = F.struct("time_key", "timestamp", "price_usd", "price_change_pct_24h")
    points = history.select(
        "coin_key",
        F.col("timestamp").alias("at"),
        F.lit(0).alias("kind"),
        F.struct("timestamp", "price_id", "price_usd").alias("point"),
        F.lit(None).cast(history.select(me.alias("m")).schema["m"].dataType).alias("me"),
    )
    probes = history.select(
        "coin_key",
        (F.col("timestamp") - F.expr(LOOKBACK)).alias("at"),
        F.lit(1).alias("kind"),
        F.lit(None).cast(points.schema["point"].dataType).alias("point"),
        me.alias("me"),
    )
    found = previous_value(
        points.unionByName(probes),
        keys=["coin_key"],
        day=F.to_date("at"),
        order=F.struct("at", "kind"),
        value=F.col("point"),
        out="base",
        when=F.col("kind") == 0,
    ).where((F.col("kind") == 1) & F.col("base").isNotNull())
    price = F.col("me.price_usd").cast("double")
    base = F.col("base.price_usd").cast("double")
    computed = F.when(base != 0, (price - base) / base * 100)
    provider = F.col("me.price_change_pct_24h").cast("double")
    return _with_coin(found, wh).select(
        "coin_id",
        F.col("me.time_key").alias("time_key"),
        F.col("me.timestamp").alias("timestamp"),
        F.col("me.price_usd").alias("price_usd"),
        F.col("base.timestamp").alias("base_timestamp"),
        F.col("base.price_usd").alias("base_price_usd"),
        computed.alias("computed_change_pct"),
        provider.alias("provider_change_pct"),
        (computed - provider).alias("difference_pct"),
    )


def coin_directory(wh: Warehouse) -> DataFrame:
    """Every stored asset with its selection-list label, by name."""
    return wh.coins.select("coin_id", "name", coin_label("name", "coin_id").alias("label")).orderBy(
        "name", "coin_id"
    )


def coin_summary(wh: Warehouse, coin_id: str | None = None) -> DataFrame:
    """Per asset: price, 24h change and cap of its last history row, and its number of history rows.

    The last row is the one with the newest poll time, then the highest
    ``price_id``; its values are taken as they are, NULLs included. With
    ``coin_id`` only that asset is summed up; an unknown id gives no row.
    """
    history = _with_time(facts_of(wh, coin_id), wh)
    per_coin = history.groupBy("coin_key").agg(
        F.max(
            F.struct("timestamp", "price_id", "price_usd", "price_change_pct_24h", "market_cap")
        ).alias("last"),
        F.count(F.lit(1)).alias("data_points"),
    )
    return _with_coin(per_coin, wh).select(
        "coin_id",
        "name",
        F.col("last.price_usd").alias("price_usd"),
        F.col("last.price_change_pct_24h").alias("price_change_pct_24h"),
        F.col("last.market_cap").alias("market_cap"),
        "data_points",
    )


def enriched_price_facts(wh: Warehouse) -> DataFrame:
    """The fact table widened with asset and calendar attributes (facts without both rows drop out)."""
    facts = wh.crypto_prices.join(wh.coins.select("coin_key", "coin_id", "name", "symbol"), "coin_key")
    facts = facts.join(wh.time_intervals.select("time_key", "timestamp", "date", "hour"), "time_key")
    return facts.select(
        "price_id",
        "coin_id",
        "name",
        "symbol",
        "time_key",
        "timestamp",
        "date",
        "hour",
        "price_usd",
        "market_cap",
        "volume_24h",
        "price_change_pct_24h",
        "snapshot_date",
    )


def stale_coins(wh: Warehouse) -> DataFrame:
    """Assets whose newest stored row is older than the market's newest minute, and by how much."""
    last = wh.crypto_prices.groupBy("coin_key").agg(F.max("time_key").alias("last_time_key"))
    newest = newest_minute(wh)
    behind = (
        F.unix_seconds(key_to_timestamp(newest)) - F.unix_seconds(key_to_timestamp(F.col("last_time_key")))
    ) / 60
    return (
        _with_coin(last, wh)
        .where(F.col("last_time_key") < newest)
        .select("coin_id", "name", "last_time_key", behind.cast("long").alias("minutes_behind"))
    )


def rank_history(wh: Warehouse) -> DataFrame:
    """Cap rank of every stored fact within its minute (NULL caps last; ties get distinct ranks)."""
    facts = _with_coin(wh.crypto_prices.select("price_id", "coin_key", "time_key", "market_cap"), wh)
    w = Window.partitionBy("time_key").orderBy(F.desc_nulls_last("market_cap"), "coin_id", "price_id")
    return facts.select("time_key", F.row_number().over(w).cast("long").alias("rank"), "coin_id", "market_cap")


def symbol_collisions(wh: Warehouse) -> DataFrame:
    """Ticker symbols held by more than one stored asset, with the ids sharing each one."""
    return (
        wh.coins.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("coin_count"), F.sort_array(F.collect_list("coin_id")).alias("coin_ids"))
        .where(F.col("coin_count") > 1)
    )


def _minutes_with_previous(wh: Warehouse, by_key: bool = False) -> DataFrame:
    """Each stored minute with the one before it, by poll timestamp or by minute key."""
    minutes = wh.time_intervals.select("time_key", "timestamp")
    if by_key:
        day, order = (F.col("time_key") / 10000).cast("long"), F.struct("time_key", "timestamp")
    else:
        day, order = F.to_date("timestamp"), F.struct("timestamp", "time_key")
    return previous_value(minutes, keys=[], day=day, order=order, value=order, out="prev").select(
        "time_key", "timestamp", F.col("prev.time_key").alias("prev_key")
    )


def poll_coverage_gaps(wh: Warehouse) -> DataFrame:
    """Holes in the stored five-minute poll sequence: consecutive minutes more than five minutes apart."""
    pairs = _minutes_with_previous(wh).where(F.col("prev_key").isNotNull())
    gap = (
        F.unix_seconds(key_to_timestamp(F.col("time_key"))) - F.unix_seconds(key_to_timestamp(F.col("prev_key")))
    ) / 60
    return (
        pairs.select(
            F.col("prev_key").alias("before_key"),
            F.col("time_key").alias("after_key"),
            gap.cast("long").alias("gap_minutes"),
        )
        .where(F.col("gap_minutes") > POLL_INTERVAL_MINUTES)
        .withColumn("missing_polls", (F.floor(F.col("gap_minutes") / POLL_INTERVAL_MINUTES) - 1).cast("long"))
    )


def list_entries_exits(wh: Warehouse) -> DataFrame:
    """Assets entering or leaving the stored market list between consecutive stored minutes (by key)."""
    pairs = _minutes_with_previous(wh, by_key=True)
    present = (
        wh.crypto_prices.select("coin_key", "time_key")
        .join(wh.coins.select("coin_key"), "coin_key", "left_semi")
        .join(pairs.select("time_key"), "time_key", "left_semi")
        .distinct()
    )
    following = pairs.where(F.col("prev_key").isNotNull()).select(
        F.col("prev_key").alias("time_key"), F.col("time_key").alias("next_key")
    )
    # Presence in the previous minute, moved forward to the minute that follows it.
    before = present.join(following, "time_key").select(
        F.col("next_key").alias("time_key"), "coin_key", F.lit(True).alias("was")
    )
    now = present.join(following.select(F.col("next_key").alias("time_key")), "time_key", "left_semi").withColumn(
        "is", F.lit(True)
    )
    both = before.join(now, ["time_key", "coin_key"], "full_outer")
    events = both.where(F.col("was").isNull() | F.col("is").isNull()).select(
        "time_key", "coin_key", F.when(F.col("is"), F.lit("enter")).otherwise(F.lit("exit")).alias("event")
    )
    return events.join(wh.coins.select("coin_key", "coin_id"), "coin_key").select("time_key", "coin_id", "event")
