"""Saved replies: flattening, quarantine of broken bodies, field gaps, outages and landing files."""

from __future__ import annotations

import datetime as dt
import json
from marketlake.schemas import PAYLOAD_SCHEMA
from marketlake.streaming import payload_stream

T0 = dt.datetime(2025, 1, 1, 0, 5, 9, 750000)

# Made-up replies of the market-list endpoint.
ITEMS = [
    {"id": "alpha", "symbol": "alp", "name": "Alpha", "current_price": 121, "market_cap": 2420000000000,
     "total_volume": 5200, "price_change_percentage_24h": 21.5, "last_updated": "2025-01-01T00:04:30.000Z",
     "roi": {"times": 1.5}, "sparkline_in_7d": {"price": [1.0, 2.0]}},
    {"id": "dust", "symbol": "dup", "name": 'Dust, "Inc"', "current_price": 1.2345678901234567e-05,
     "market_cap": None, "total_volume": 1, "last_updated": "2025-01-01T00:04:32.000Z"},
]


def payload_frame(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def sample(spark):
    return payload_frame(
        spark,
        [
            (1, "c1", T0, 200, json.dumps(ITEMS)),
            (2, "c1", T0 + dt.timedelta(minutes=5), 429, json.dumps({"status": {"error_code": 429}})),
            (3, "c1", T0 + dt.timedelta(minutes=10), 200, json.dumps(ITEMS)[:40]),
            (4, "c1", T0 + dt.timedelta(minutes=15), 200, json.dumps(ITEMS[0])),
        ],
    )


def brute_force_outages(rows):
    runs, current = [], None
    by_collector = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_collector.setdefault(r[1], []).append(r)
    for collector, items in by_collector.items():
        current = None
        for pid, _, at, status in items:
            if status != 200:
                if current is None:
                    current = [collector, at, at, 0]
                current[2] = at
                current[3] += 1
            elif current is not None:
                runs.append(tuple(current))
                current = None
        if current is not None:
            runs.append(tuple(current))
    return sorted(runs)


def test_replayed_replies_are_set_aside_once(spark, scratch):
    for _ in range(2):
        payload_stream.land_batch(spark, sample(spark), 7, f"{scratch}/landing", f"{scratch}/aside")
    payload_stream.land_batch(spark, sample(spark), 8, f"{scratch}/landing", f"{scratch}/aside")
    aside = spark.read.parquet(f"{scratch}/aside").select("batch_id", "payload_id").collect()
    assert sorted(map(tuple, aside)) == [(7, 3), (7, 4), (8, 3), (8, 4)]
