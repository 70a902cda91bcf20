"""Staged-flight reports against their DuckDB statements at a small scale."""

import datetime as dt
import math

import duckdb
import pytest

from skyledger.plans import flight_reports
from skyledger.plans.flight_reports_sql import REPORTS_SQL


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["flight_records", "airport_directory", "weather_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REPORTS_SQL))
def test_report_matches_sql(spark, duck, data_root, name):
    df = getattr(flight_reports, name)(spark, f"{data_root}/sf0.01")
    got = _sorted(df.collect())
    want = _sorted(duck.execute(REPORTS_SQL[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
