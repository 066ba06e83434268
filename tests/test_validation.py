"""Parsing and validation of landed text, including deliberately broken values made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.functions.parsing import parse_amount, parse_poll_time, parse_provider_time
from marketlake.operators.snapshots import invalid_rows, typed_rows
from marketlake.schemas import LANDED_SCHEMA

AMOUNTS = [
    ("1.23e-05", Decimal("0.0000123")),
    ("1200.0", Decimal(1200)),
    ("1E+3", Decimal(1000)),
    ("64123.1", Decimal("64123.1")),
    ("NaN", None),
    ("-", None),
    ("", None),
    ("Infinity", None),
    ("1,200", None),
    ("0x10", None),
]

POLL_TIMES = [
    ("2025-01-01 00:05:09", dt.datetime(2025, 1, 1, 0, 5, 9)),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2025-02-30 10:00:00", None),
    ("2025-01-01 24:00:00", None),
    ("2025-1-1 0:5:9", None),
    ("01/01/2025 00:05:09", None),
    ("2025-01-01T00:05:09", None),
    ("2025-01-01 00:05", None),
    ("1735689909", None),
    ("N/A", None),
    ("", None),
]


@pytest.mark.parametrize("text,expected", AMOUNTS)
def test_parse_amount(spark, text, expected):
    value = spark.createDataFrame([(text,)], "v string").select(parse_amount("v").alias("x")).first().x
    assert value == expected


@pytest.mark.parametrize("text,expected", POLL_TIMES)
def test_parse_poll_time(spark, text, expected):
    value = spark.createDataFrame([(text,)], "v string").select(parse_poll_time("v").alias("x")).first().x
    assert value == expected


def test_parse_provider_time_keeps_the_zone(spark):
    rows = spark.createDataFrame(
        [("2024-12-31T19:59:55.596Z",), ("2024-12-31T19:59:55.596+01:00",), ("garbage",), (None,)], "v string"
    ).select(parse_provider_time("v").alias("x")).collect()
    assert [r.x for r in rows] == [
        dt.datetime(2024, 12, 31, 19, 59, 55, 596000),
        dt.datetime(2024, 12, 31, 18, 59, 55, 596000),
        None,
        None,
    ]


def row(**changes):
    base = dict(
        id="alpha", symbol="alp", name="Alpha", current_price="1", market_cap="2", total_volume="3",
        price_change_percentage_24h="4", last_updated="2025-01-01T00:00:00.000Z",
        collected_at="2025-01-01 00:05:09", source_file="f.csv", landed_at=dt.datetime(2025, 1, 1, 0, 6),
    )
    base.update(changes)
    return tuple(base[f.name] for f in LANDED_SCHEMA.fields)


def test_reasons_name_every_failing_column(spark):
    rows = [
        row(),
        row(id="  "),
        row(id=None, current_price="NaN"),
        row(symbol=None, name=None),
        row(market_cap="", total_volume="n/a", price_change_percentage_24h="x"),
        row(collected_at="2025-02-30 10:00:00"),
        row(market_cap=None, total_volume=None, price_change_percentage_24h=None, last_updated="junk"),
        row(),
    ]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    reasons = sorted(tuple(r.reasons) for r in invalid_rows(df).collect())
    assert reasons == [
        ("collected_at",),
        ("current_price", "id"),
        ("id",),
        ("market_cap", "price_change_percentage_24h", "total_volume"),
        ("name", "symbol"),
    ]
    typed = typed_rows(df).collect()
    assert len(typed) == 3
    assert sum(1 for r in typed if r.last_updated is None and r.market_cap is None) == 1
