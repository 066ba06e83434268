"""The continuous load: equal to the batch load, restartable, replay-safe, with live derived tables."""

from __future__ import annotations

import datetime as dt
import os
import time
from pathlib import Path

from marketlake.plans import analytics
from marketlake.plans.load import load_snapshots, loaded_days
from marketlake.sources.landing import read_landing_csv
from marketlake.sources.warehouse import read_warehouse
from marketlake.streaming import warehouse_stream
from tests.conftest import normalized_rows
from tests.fixtures import POLLS, write_poll

LATE = [
    "alpha,alp,Alpha,105,2100000000000,5000,4,2024-12-31T23:50:30.000Z,2024-12-31 23:50:07",
    "beta,bet,Beta,11,3100000000,400,1,2024-12-31T23:50:31.000Z,2024-12-31 23:50:07",
]


def land(folder: Path, name: str, lines: list[str], at: float) -> None:
    path = write_poll(folder, name, lines)
    os.utime(path, (at, at))


def land_fixture(folder: Path, polls: list[int]) -> None:
    base = time.time() - 3600
    for i, (_, lines) in enumerate(POLLS.items()):
        if i in polls:
            land(folder, f"poll{i}", lines, base + 60 * i)


def run_stream(spark, landing: Path, location: str, checkpoint: str) -> None:
    stream = warehouse_stream.landing_csv_stream(spark, str(landing), max_files_per_trigger=1)
    query = warehouse_stream.start_warehouse_stream(stream, location, checkpoint, trigger={"availableNow": True})
    query.awaitTermination()


def facts_by_key(spark, location: str):
    wh = read_warehouse(spark, location)
    rows = wh.crypto_prices.join(wh.coins, "coin_key").select(
        "coin_id", "time_key", "price_usd", "market_cap", "volume_24h", "price_change_pct_24h", "collected_at"
    )
    return normalized_rows(rows.collect())


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    landing = Path(scratch) / "landing"
    land_fixture(landing, [0, 1])
    stream_wh, checkpoint = f"{scratch}/stream_wh", f"{scratch}/ckpt"
    run_stream(spark, landing, stream_wh, checkpoint)
    assert read_warehouse(spark, stream_wh).crypto_prices.count() == 6
    land_fixture(landing, [2])
    land(landing, "late", LATE, time.time())
    run_stream(spark, landing, stream_wh, checkpoint)
    run_stream(spark, landing, stream_wh, checkpoint)

    batch_wh = f"{scratch}/batch_wh"
    load_snapshots(spark, read_landing_csv(spark, str(landing)), batch_wh)
    assert facts_by_key(spark, stream_wh) == facts_by_key(spark, batch_wh)
    wh = read_warehouse(spark, stream_wh)
    assert wh.crypto_prices.count() == 12
    assert wh.crypto_prices.select("price_id").distinct().count() == 12


def test_replayed_batch_inserts_nothing(spark, scratch):
    landing = Path(scratch) / "landing"
    land_fixture(landing, [0, 1, 2])
    batch = read_landing_csv(spark, str(landing))
    location = f"{scratch}/wh"
    first = warehouse_stream.load_batch(spark, batch, 0, location)
    again = warehouse_stream.load_batch(spark, batch, 0, location)
    assert (first["new_coins"], first["new_minutes"], first["new_facts"]) == (5, 3, 10)
    assert (again["new_coins"], again["new_minutes"], again["new_facts"]) == (0, 0, 0)


def test_first_landed_file_wins(spark, scratch):
    landing = Path(scratch) / "landing"
    base = time.time() - 100
    land(landing, "first", ["alpha,alp,Alpha,100,1,1,1,2025-01-01T00:04:30.000Z,2025-01-01 00:05:30"], base)
    land(landing, "second", ["alpha,alp,Alpha,200,1,1,1,2025-01-01T00:04:00.000Z,2025-01-01 00:05:09"], base + 10)
    location = f"{scratch}/wh"
    run_stream(spark, landing, location, f"{scratch}/ckpt")
    prices = [r.price_usd for r in read_warehouse(spark, location).crypto_prices.collect()]
    assert [float(p) for p in prices] == [100.0]


def test_derived_tables_follow_the_warehouse(spark, scratch):
    landing = Path(scratch) / "landing"
    land_fixture(landing, [0, 1, 2])
    location = f"{scratch}/wh"
    checkpoint = f"{scratch}/ckpt"
    run_stream(spark, landing, location, checkpoint)
    hourly_before = {
        (r.coin_id, str(r.hour)): r.avg_price_usd
        for r in warehouse_stream.streamed_hourly_average(spark, location).collect()
    }
    land(landing, "late", LATE, time.time())
    run_stream(spark, landing, location, checkpoint)
    wh = read_warehouse(spark, location)
    latest = warehouse_stream.streamed_latest_prices(spark, location).collect()
    assert latest == analytics.latest_prices(wh).collect()
    hourly = warehouse_stream.streamed_hourly_average(spark, location)
    assert normalized_rows(hourly.collect()) == normalized_rows(analytics.hourly_average_price(wh).collect())
    after = {(r.coin_id, str(r.hour)): r.avg_price_usd for r in hourly.collect()}
    assert hourly_before[("alpha", "2024-12-31 23:00:00")] == 100
    assert after[("alpha", "2024-12-31 23:00:00")] == 102.5


def test_frames_read_before_a_refresh_still_run(spark, scratch):
    landing, location, checkpoint = Path(scratch) / "landing", f"{scratch}/wh", f"{scratch}/ckpt"
    land_fixture(landing, [0, 1, 2])
    run_stream(spark, landing, location, checkpoint)
    frames = [warehouse_stream.streamed_hourly_average(spark, location), warehouse_stream.streamed_latest_prices(spark, location)]
    before = [normalized_rows(frame.collect()) for frame in frames]
    land(landing, "late", LATE, time.time())
    run_stream(spark, landing, location, checkpoint)
    assert [normalized_rows(frame.collect()) for frame in frames] == before
    assert normalized_rows(warehouse_stream.streamed_hourly_average(spark, location).collect()) != before[0]


def test_refresh_looks_only_at_days_loaded_since(spark, scratch):
    landing, location = Path(scratch) / "landing", f"{scratch}/wh"
    land_fixture(landing, [0])
    load_snapshots(spark, read_landing_csv(spark, str(landing)), location)
    warehouse_stream.refresh_derived(spark, location)
    mark = warehouse_stream.committed_watermark(spark, location)
    assert loaded_days(spark, location, mark) == []
    for poll in (1, 2):  # two loads without a refresh between them
        folder = Path(scratch) / f"more{poll}"
        land_fixture(folder, [poll])
        load_snapshots(spark, read_landing_csv(spark, str(folder)), location)
    assert loaded_days(spark, location, mark) == [dt.date(2025, 1, 1)]
    assert warehouse_stream.refresh_derived(spark, location) == 7
    hourly = warehouse_stream.streamed_hourly_average(spark, location).collect()
    assert normalized_rows(hourly) == normalized_rows(analytics.hourly_average_price(read_warehouse(spark, location)).collect())
