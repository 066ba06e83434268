"""The load and the analytic queries on the three-poll fixture, with exact order."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from marketlake.plans import analytics
from marketlake.plans.load import InvalidRowsError, load_snapshots
from marketlake.sources.landing import read_landing_csv
from marketlake.sources.warehouse import read_warehouse
from tests.fixtures import POLLS, write_poll, write_polls


def load_folder(spark, landing: Path, location: str, **kw):
    raw = read_landing_csv(spark, str(landing))
    return load_snapshots(spark, raw, location, **kw)


@pytest.fixture()
def loaded(spark, scratch):
    landing = write_polls(Path(scratch) / "landing")
    location = f"{scratch}/wh"
    result = load_folder(spark, landing, location)
    return read_warehouse(spark, location), result, landing, location


def test_one_load_then_rerun(spark, loaded):
    wh, result, landing, location = loaded
    assert (result.new_coins, result.new_minutes, result.new_facts) == (5, 3, 10)
    again = load_folder(spark, landing, location)
    assert (again.new_coins, again.new_minutes, again.new_facts) == (0, 0, 0)


def test_poll_by_poll(spark, scratch):
    location = f"{scratch}/wh"
    seen = []
    for i, (_, lines) in enumerate(POLLS.items()):
        folder = write_poll(Path(scratch) / f"landing{i}", f"poll{i}", lines).parent
        r = load_folder(spark, folder, location)
        seen.append((r.new_coins, r.new_minutes, r.new_facts))
    assert seen == [(3, 1, 3), (1, 1, 3), (1, 1, 4)]


def test_keys_and_frozen_names(spark, loaded):
    wh = loaded[0]
    keys = sorted(r.time_key for r in wh.time_intervals.collect())
    assert keys == [202412312355, 202501010000, 202501010005]
    names = {r.coin_id: r.name for r in wh.coins.collect()}
    assert names["beta"] == "Beta"
    assert names["dust"] == "Dust, Inc"
    coin_keys = [r.coin_key for r in wh.coins.collect()]
    assert len(set(coin_keys)) == 5
    price_ids = [r.price_id for r in wh.crypto_prices.collect()]
    assert len(set(price_ids)) == 10


def test_latest_prices_order_and_poll_time(loaded):
    rows = analytics.latest_prices(loaded[0]).collect()
    assert [r.coin_id for r in rows] == ["alpha", "twin", "beta", "dust", "stale"]
    stale = [r for r in rows if r.coin_id == "stale"][0]
    assert str(stale.last_updated) == "2024-12-31 23:55:07"


def test_movers(loaded):
    wh = loaded[0]
    assert [r.coin_id for r in analytics.top_gainers(wh).collect()] == ["dust", "alpha", "beta", "twin"]
    assert [r.coin_id for r in analytics.top_losers(wh).collect()] == ["beta", "twin", "alpha", "dust"]
    assert [r.coin_id for r in analytics.top_gainers(wh, skip_nulls=True).collect()] == ["alpha", "beta", "twin"]
    assert [r.position for r in analytics.top_gainers(wh).collect()] == [1, 2, 3, 4]


def test_price_history(loaded):
    wh = loaded[0]
    assert [r.price_usd for r in analytics.price_history(wh, "alpha").collect()] == [
        Decimal(100), Decimal(110), Decimal(121)
    ]
    assert analytics.price_history(wh, "nope").count() == 0
    assert analytics.price_history(wh, "al'pha").count() == 0


def test_market_cap_rankings(loaded):
    rows = analytics.market_cap_rankings(loaded[0]).collect()
    assert [r.coin_id for r in rows] == ["dust", "alpha", "beta", "twin", "stale"]
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert [r.coin_id for r in analytics.top_by_cap(loaded[0], k=2).collect()] == ["dust", "alpha"]


def test_hourly_average(loaded):
    rows = analytics.hourly_average_price(loaded[0]).collect()
    got = {(r.coin_id, str(r.hour)): r.avg_price_usd for r in rows}
    assert got[("alpha", "2024-12-31 23:00:00")] == 100
    assert got[("beta", "2024-12-31 23:00:00")] == 10
    assert got[("stale", "2024-12-31 23:00:00")] == 5
    assert got[("alpha", "2025-01-01 00:00:00")] == 115.5
    assert got[("beta", "2025-01-01 00:00:00")] == 8.5
    assert got[("dust", "2025-01-01 00:00:00")] == pytest.approx(0.0000124)
    assert got[("twin", "2025-01-01 00:00:00")] == 2.675
    assert len(rows) == 7


def test_directory_and_summary(loaded):
    wh = loaded[0]
    assert [r.coin_id for r in analytics.coin_directory(wh).collect()] == ["alpha", "twin", "beta", "dust", "stale"]
    assert analytics.coin_directory(wh).where("coin_id = 'dust'").first().label == "Dust, Inc (dust)"
    alpha = analytics.coin_summary(wh).where("coin_id = 'alpha'").first()
    assert (alpha.price_usd, alpha.price_change_pct_24h, alpha.market_cap, alpha.data_points) == (
        Decimal(121), Decimal(21), Decimal(2420000000000), 3
    )


def test_file_landed_twice_and_same_minute_restart(spark, scratch):
    landing = write_polls(Path(scratch) / "landing")
    write_poll(landing, "poll2 (1)", POLLS["2025-01-01 00:05:09"])
    write_poll(
        landing,
        "restart",
        ["alpha,alp,Alpha,999,2420000000000,5200,21,2025-01-01T00:05:35.000Z,2025-01-01 00:05:40"],
    )
    location = f"{scratch}/wh"
    r = load_folder(spark, landing, location)
    assert (r.new_minutes, r.new_facts) == (3, 10)
    wh = read_warehouse(spark, location)
    prices = [x.price_usd for x in analytics.price_history(wh, "alpha").collect()]
    assert prices == [Decimal(100), Decimal(110), Decimal(121)]
    minute = wh.time_intervals.where("time_key = 202501010005").first()
    assert str(minute.timestamp) == "2025-01-01 00:05:09"


def test_corrections_ignored_and_backfill_accepted(spark, loaded, scratch):
    wh, _, _, location = loaded
    late = write_poll(
        Path(scratch) / "late",
        "late",
        [
            "alpha,alp,Alpha,555,2420000000000,5200,21,2025-01-01T00:04:30.000Z,2025-01-01 00:05:09",
            "alpha,alp,Alpha,50,1000000000000,5200,3,2024-12-01T10:00:00.000Z,2024-12-01 10:00:05",
            "newbie,new,Newbie,1,1000,1,1,2025-01-01T00:05:30.000Z,2025-01-01 00:05:40",
        ],
    ).parent
    r = load_folder(spark, late, location)
    assert (r.new_coins, r.new_minutes, r.new_facts) == (1, 1, 2)
    wh = read_warehouse(spark, location)
    alpha = [x.price_usd for x in analytics.price_history(wh, "alpha").collect()]
    assert alpha == [Decimal(50), Decimal(100), Decimal(110), Decimal(121)]
    newbie = analytics.latest_prices(wh).where("coin_id = 'newbie'").first()
    assert str(newbie.last_updated) == "2025-01-01 00:05:09"
    assert [x.coin_id for x in analytics.top_gainers(wh).collect()][:2] == ["dust", "alpha"]


def test_invalid_rows_fail_before_any_write(spark, scratch):
    landing = write_polls(Path(scratch) / "landing")
    # Made-up broken rows: an empty id, a NaN price and a junk poll time.
    write_poll(
        landing,
        "broken",
        [
            ",x,X,1,1,1,1,2025-01-01T00:00:00.000Z,2025-01-01 00:10:00",
            "bad,b,Bad,NaN,1,1,1,2025-01-01T00:00:00.000Z,2025-01-01 00:10:00",
            "junk,j,Junk,1,1,1,1,2025-01-01T00:00:00.000Z,N/A",
        ],
    )
    location = f"{scratch}/wh"
    with pytest.raises(InvalidRowsError):
        load_folder(spark, landing, location)
    assert read_warehouse(spark, location).coins.count() == 0
    r = load_folder(spark, landing, location, on_invalid="quarantine")
    assert (r.new_coins, r.new_facts, r.invalid_rows) == (5, 10, 3)
    quarantined = spark.read.parquet(f"{location}/quarantine").collect()
    assert sorted(tuple(q.reasons) for q in quarantined) == [("collected_at",), ("current_price",), ("id",)]


def test_swapped_header_fails_read(spark, scratch):
    header = "symbol,id,name,current_price,market_cap,total_volume,price_change_percentage_24h,last_updated,collected_at"
    folder = write_poll(Path(scratch) / "swapped", "p", POLLS["2024-12-31 23:55:07"], header=header).parent
    with pytest.raises(Exception):
        read_landing_csv(spark, str(folder)).collect()


def test_quoted_names_read_exactly(spark, scratch):
    line = 'q,q,"x ""y"", z",1,1,1,1,2025-01-01T00:00:00.000Z,2025-01-01 00:10:00'
    folder = write_poll(Path(scratch) / "quoted", "p", [line]).parent
    assert read_landing_csv(spark, str(folder)).first().name == 'x "y", z'


def test_empty_landing_folder(spark, scratch):
    folder = Path(scratch) / "empty"
    folder.mkdir()
    location = f"{scratch}/wh"
    r = load_folder(spark, folder, location)
    assert (r.new_coins, r.new_minutes, r.new_facts, r.invalid_rows) == (0, 0, 0, 0)
    assert analytics.latest_prices(read_warehouse(spark, location)).count() == 0


def test_ad_hoc_sql_binds_values(spark, loaded):
    from marketlake.plans.sql import DAILY_ASSET_SUMMARY, run_sql

    wh = loaded[0]
    rows = run_sql(spark, wh, DAILY_ASSET_SUMMARY, {"coin_id": "alpha"}).orderBy("day").collect()
    assert [(str(r.day), r.points, r.close_usd) for r in rows] == [
        ("2024-12-31", 1, Decimal(100)),
        ("2025-01-01", 2, Decimal(121)),
    ]
    assert run_sql(spark, wh, DAILY_ASSET_SUMMARY, {"coin_id": "x' OR '1'='1"}).count() == 0
