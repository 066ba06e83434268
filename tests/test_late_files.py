"""Files that land late: prices as known on a day, and restated facts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.plans.known_prices import prices_as_known
from marketlake.schemas import LANDED_SCHEMA, WAREHOUSE_SCHEMAS
from marketlake.sources.warehouse import Warehouse


def landed(spark, rows):
    """Rows are (id, price, cap, poll time, landing day of January 2025)."""
    full = [
        (i, "s", "n", price, cap, None, None, None, polled, "f.csv", None if day is None else dt.datetime(2025, 1, day, 23, 59))
        for i, price, cap, polled, day in rows
    ]
    return spark.createDataFrame(full, LANDED_SCHEMA)


def test_known_prices_by_hand(spark):
    rows = [
        ("a", "1", None, "2025-01-01 10:00:00", 1),
        ("a", "3", None, "2025-01-02 09:00:00", 4),  # late: unknown on days 2 and 3
        ("a", "2", None, "2025-01-02 08:00:00", 2),
        ("a", "2.5", None, "2025-01-02 09:00:00", 4),  # the lower price of one poll time counts
        ("a", "junk", None, "2025-01-03 09:00:00", 3),
        ("b", "7", None, "2024-12-30 00:00:00", 3),  # polled before the first landing, known from day 3
        ("c", "9", None, "2025-01-04 23:59:59", 4),
        ("d", "9", None, "2025-01-05 00:00:00", 4),  # polled after the last day
    ]
    want = {
        (1, "a"): (1, 1), (2, "a"): (2, 2.5), (3, "a"): (2, 2.5), (4, "a"): (2.5, 2.5),
        (1, "b"): (None, 7), (2, "b"): (None, 7), (3, "b"): (7, 7), (4, "b"): (7, 7),
        (4, "c"): (9, 9),
    }
    for given in (rows, rows[::-1] + rows):
        got = prices_as_known(landed(spark, given)).collect()
        assert {(r.day.day, r.coin_id): (r.known_price_usd, r.final_price_usd) for r in got} == want
        assert len(got) == len(want)
        assert {r.known_collected_at for r in got if (r.day.day, r.coin_id) == (4, "a")} == {dt.datetime(2025, 1, 2, 9)}
    assert prices_as_known(landed(spark, [])).count() == 0


def stored(spark):
    def fact(price_id, coin_key, minute, price, cap):
        t = dt.datetime(2025, 1, 1, 0, minute, 5)
        return (price_id, coin_key, 202501010000 + minute, Decimal(price), cap and Decimal(cap), Decimal(4), None, t, t.date())

    coins = [(1, "a", "s", "n", None), (2, "A", "s", "n", None)]
    facts = [fact(1, 1, 1, 10, 5), fact(2, 1, 1, 11, 5), fact(3, 1, 2, 12, 5), fact(4, 2, 1, 13, 5), fact(5, 9, 1, 14, None)]
    return Warehouse(spark.createDataFrame(coins, WAREHOUSE_SCHEMAS["coins"]), None, spark.createDataFrame(facts, WAREHOUSE_SCHEMAS["crypto_prices"]))


CORRECTIONS = [
    ("a", "20", None, "2025-01-01 00:01:09", 3),  # both rows of the pair change, and their cap becomes NULL
    ("a", "99", "1", "2025-01-01 00:01:30", 2),  # a later poll of the same minute
    ("a", "NaN", "1", "2025-01-01 00:02:00", 3),
    ("a", "50", "1", "2025-01-01 00:03:00", 3),  # no stored fact: none is added
    ("b", "50", "1", "2025-01-01 00:01:00", 3),
]
