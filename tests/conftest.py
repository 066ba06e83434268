"""Shared fixtures: one local Spark session, test-data folders and a DuckDB runner for expected-result SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from marketlake.session import local_session

TABLES = ["market_snapshots", "market_payloads", "coins", "time_intervals", "crypto_prices"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app_name="marketlake-tests")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="marketlake-test-")


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, Decimal):
        return ("num", format(value.normalize(), "f") if value == value else "nan")
    if isinstance(value, float):
        return ("num", format(Decimal(f"{value:.9g}").normalize(), "f"))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", str(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(normalize(v) for v in value))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return ("v", value)


def normalized_rows(rows) -> list:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()
