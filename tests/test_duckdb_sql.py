"""Each job against the SQL statement of its expected result, run by DuckDB over the same tables.

Rows are compared as multisets (order is checked in the golden tests);
timestamps are compared in UTC and numbers by value.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from marketlake import jobs
from tests.conftest import data_root, duckdb_rows, normalized_rows

PLANS = Path(jobs.__file__).parent / "plans"
CHECKED = sorted(p.stem for p in PLANS.glob("*.sql") if p.stem in jobs.JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_duckdb_sql(spark, name, folder):
    data_dir = str(data_root() / folder)
    df = jobs.JOBS[name](spark, data_dir)
    columns, expected = duckdb_rows(data_dir, (PLANS / f"{name}.sql").read_text())
    assert df.columns == columns
    got = normalized_rows(df.collect())
    want = normalized_rows(expected)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]
