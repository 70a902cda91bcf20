"""Reports on disruptions and year-to-date figures against their DuckDB statements."""

import glob
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from skyledger.plans import disruptions, disruptions_sql, year_to_date
from skyledger.plans.model import Model
from skyledger.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def exact(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()


def bag(rows):
    plain = lambda v: round(v, 6) if isinstance(v, float) and not math.isnan(v) else v
    return Counter(tuple(plain(v) for v in r) for r in rows)


@pytest.mark.parametrize("report", ["storm_recovery", "weather_delay_by_conditions", "weather_reason_check"])
def test_equals_sql(spark, folder, report):
    want = exact(folder, getattr(disruptions_sql, f"{report.upper()}_SQL"))
    assert len(want) > 20
    assert bag(getattr(disruptions, report)(spark, folder).collect()) == bag(want)


def test_year_to_date(spark, folder):
    got = {tuple(r)[:3]: r for r in year_to_date.year_to_date_airport_figures(spark, folder).collect()}
    want = exact(folder, disruptions_sql.YEAR_TO_DATE_SQL)
    assert got.keys() == {r[:3] for r in want}
    for origin, year, month, flights, cancelled, weather, tails, delays in want:
        r = got[origin, year, month]
        assert (r.flights, r.cancelled, r.weather_cancelled) == (flights, cancelled, weather)
        assert abs(r.tails_estimate - tails) <= 0.05 * tails
        if delays:
            n, middle = len(delays), math.ceil(len(delays) / 2)
            ranks = [i for i, d in enumerate(delays, 1) if d == r.median_arr_delay_min]
            assert any(abs(i - middle) <= 0.01 * n for i in ranks)
        else:
            assert r.median_arr_delay_min is None


def test_a_month_is_added_or_corrected_alone(spark, scratch, data_root):
    staged = Model(spark, f"{data_root}/sf0.001").staged.checkpoint()
    wh = Warehouse(spark, scratch)
    months = sorted(tuple(r) for r in staged.select("year", "month").distinct().collect())
    wrong = staged.filter(F.col("month") < months[-1][1]).withColumn("cancelled_flg", F.lit(1))
    year_to_date.store_summaries(wh, wrong)
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{scratch}/**/*.parquet", recursive=True)}
    year_to_date.store_summaries(wh, staged, months[-1:])
    assert {p: os.stat(p).st_mtime_ns for p in before} == before
    rows = year_to_date.store_summaries(wh, staged, months[:-1])
    figures = lambda df: bag(year_to_date.merge_to_date(df).collect())
    assert figures(rows) == figures(year_to_date.summarise(staged))
