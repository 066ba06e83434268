"""Market shares and asset risk against direct computations. All assets and prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from marketlake.plans.markets import asset_risk_report, market_dominance, market_index
from marketlake.plans.reports import price_history_page
from marketlake.schemas import WAREHOUSE_SCHEMAS
from marketlake.sources.warehouse import Warehouse

START = dt.datetime(2025, 1, 1)


def warehouse(spark, facts, coins=("a", "b", "c", "d")):
    """Facts are (coin number, minutes from the start, price, cap); price_id follows their order."""
    minutes = {m: START + dt.timedelta(minutes=m, seconds=7) for _, m, *_ in facts}
    times = [(int(t.strftime("%Y%m%d%H%M")), t, t.date(), t.hour, t.minute, t.day, t.month, t.year) for t in minutes.values()]
    rows = []
    for i, (coin, m, price, cap) in enumerate(facts):
        t = minutes[m]
        rows.append((i, coin, int(t.strftime("%Y%m%d%H%M")), Decimal(str(price)), None if cap is None else Decimal(cap), None, None, t, t.date()))
    assets = [(i, c, c, c.upper(), None) for i, c in enumerate(coins)]
    return Warehouse(*(spark.createDataFrame(r, WAREHOUSE_SCHEMAS[n]) for n, r in zip(("coins", "time_intervals", "crypto_prices"), (assets, times, rows))))


def test_dominance_by_hand(spark):
    facts = [
        (0, 5, 1, 60), (0, 50, 1, 75), (0, 55, 1, None),  # the last known cap of the hour counts
        (1, 50, 1, 20), (1, 50, 1, 25),  # stored twice: the later write counts once
        (2, 10, 1, None),  # no cap: no row
        (9, 10, 1, 1_000_000),  # no such asset: not in the total
        (0, 65, 1, 0), (1, 65, 1, 0),  # a total of nothing has no shares
        (1, 130, 1, 5),
    ]
    got = {(r.coin_id, r.hour.hour): (int(r.market_cap), r.total_market_cap, r.share_pct) for r in market_dominance(warehouse(spark, facts)).collect()}
    assert got == {("a", 0): (75, 100, 75), ("b", 0): (25, 100, 25), ("a", 1): (0, 0, None), ("b", 1): (0, 0, None), ("b", 2): (5, 5, 100)}


def risk_directly(facts, coins, reference):
    closes = {}
    for i, (coin, m, price, _) in enumerate(facts):
        if price > 0 and coin < len(coins):
            closes.setdefault(coins[coin], {}).setdefault(m // 60, []).append((m, i, float(price)))
    closes = {c: {h: max(rows)[2] for h, rows in hours.items()} for c, hours in closes.items()}
    returns = {c: {h: math.log(p / hours[h - 1]) for h, p in hours.items() if h - 1 in hours} for c, hours in closes.items()}
    report = {}
    for c, hours in closes.items():
        own = list(returns[c].values())
        mean = sum(own) / len(own) if own else 0
        volatility = math.sqrt(sum((r - mean) ** 2 for r in own) / (len(own) - 1)) if len(own) > 1 else None
        fall = max(100 * (1 - p / max(q for k, q in hours.items() if k <= h)) for h, p in hours.items())
        both = [(r, returns[reference][h]) for h, r in returns[c].items() if h in returns.get(reference, {})]
        correlation = None
        if len({x for x, _ in both}) > 1 and len({y for _, y in both}) > 1:
            mx, my = (sum(v) / len(both) for v in zip(*both))
            correlation = sum((x - mx) * (y - my) for x, y in both) / math.sqrt(sum((x - mx) ** 2 for x, _ in both) * sum((y - my) ** 2 for _, y in both))
        report[c] = (len(hours), volatility, fall, correlation)
    return report


def test_risk_equals_direct_computation(spark):
    rng = random.Random(4)
    coins = ["flag", "noisy", "flat", "gaps", "once", "never"]
    facts = []
    for m in range(0, 60 * 40, 20):
        facts += [(0, m, round(100 * math.exp(rng.gauss(0, 0.1)), 6), 1), (1, m, round(rng.uniform(1, 9), 4), 1), (2, m, 7, 1)]
        if m // 60 % 3:
            facts.append((3, m, round(rng.uniform(50, 60), 3), 1))
    facts += [(4, 30, 5, 1), (5, 30, 0, 1), (9, 30, 5, 1), (0, 20, 55, 1), (1, 2000, 0, 1)]
    got = {r.coin_id: tuple(r)[2:] for r in asset_risk_report(warehouse(spark, facts, coins), "flag").collect()}
    want = risk_directly(facts, coins, "flag")
    assert got.keys() == want.keys() == {"flag", "noisy", "flat", "gaps", "once"}
    for coin, figures in want.items():
        known = [i for i, figure in enumerate(figures) if figure is not None]
        assert [i for i, figure in enumerate(got[coin]) if figure is not None] == known
        assert [got[coin][i] for i in known] == pytest.approx([figures[i] for i in known], rel=1e-9, abs=1e-12)
    assert got["flat"][1:] == (0, 0, None) and got["once"] == (1, None, 0, None)


def test_history_page_by_hand(spark):
    facts = [(0, 5, 2.675, 999999), (0, 10, 1234567.891, None), (0, 10, 3, 1_500_000_000), (1, 20, 9, 1)]
    wh = warehouse(spark, facts)
    rows = [(r.section, r.timestamp.minute, r.price, r.change, r.market_cap, r.data_points) for r in price_history_page(wh, "a").collect()]
    assert rows == [
        ("summary", 10, "$3.00", None, "$1.50B", 3),
        ("history", 5, "$2.67", None, "$1000.00K", None),
        ("history", 10, "$1,234,567.89", None, None, None),
        ("history", 10, "$3.00", None, "$1.50B", None),
    ]
    assert price_history_page(wh, "nobody's").count() == price_history_page(wh, "d").count() == 0


INDEX_FACTS = [
    (0, 5, 10, 300), (1, 5, 2, 100), (2, 5, 7, None),  # no cap: no member of the next hour
    (0, 65, 11, 400), (1, 70, 9, 1), (1, 70, 4, 100), (2, 65, 70, 900),  # stored twice: the later write counts
    (3, 65, 5, 10_000),  # newly listed: counts from the next hour on
    (3, 250, 10, 1), (2, 250, 70, 900),  # hours without data are skipped, and 0 and 1 have left
    (1, 310, 1, 5),  # no asset has a price in both hours
]


def test_index_by_hand(spark):
    got = [(r.hour.hour, r.members, pytest.approx(r.index_value)) for r in market_index(warehouse(spark, INDEX_FACTS)).orderBy("hour").collect()]
    second = 100 * (300 * 11 / 10 + 100 * 4 / 2) / 400
    fourth = second * (10_000 * 10 / 5 + 900 * 1) / 10_900
    assert got == [(0, 0, 100), (1, 2, second), (4, 2, fourth), (5, 0, fourth)]


def test_index_keeps_the_largest_and_ignores_the_scale_of_caps(spark):
    got = market_index(warehouse(spark, INDEX_FACTS), members=1).orderBy("hour").collect()
    assert [r.index_value for r in got] == pytest.approx([100, 110, 220, 220])
    scaled = [(coin, m, price, None if cap is None else cap * 7) for coin, m, price, cap in INDEX_FACTS]
    plain, large = ([r.index_value for r in market_index(warehouse(spark, f)).orderBy("hour").collect()] for f in (INDEX_FACTS, scaled))
    assert plain == pytest.approx(large)
    assert market_index(warehouse(spark, INDEX_FACTS, coins=())).count() == 0
