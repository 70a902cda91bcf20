"""Facts, weather history and marts against their DuckDB statements (normal and odd inputs)."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from skyledger.plans import flight_reports, jobs, marts, weather_reports
from skyledger.plans.marts_sql import MARTS_SQL

QUERIES = {
    "cancellation_weather_summary": marts.cancellation_weather_summary,
    "cancelled_with_weather": jobs.cancelled_with_weather,
    "cancelled_base": jobs.cancelled_base,
    "build_completed_flights": jobs.build_completed_flights,
    "build_cancelled_flights": jobs.build_cancelled_flights,
    "build_weather_history": jobs.build_weather_history,
    "weather_delay_summary": marts.weather_delay_summary,
    "completed_with_departure_weather": marts.completed_with_departure_weather,
    "wind_band_cancellation_rate": marts.wind_band_cancellation_rate,
    "cancellations_by_phenomenon": marts.cancellations_by_phenomenon,
    "freezing_weather_delays": marts.freezing_weather_delays,
    "weather_coverage": marts.weather_coverage,
    "storm_day_cancellation_lift": marts.storm_day_cancellation_lift,
    "completed_then_cancelled": flight_reports.completed_then_cancelled,
    "unknown_origin_codes": flight_reports.unknown_origin_codes,
    "station_daily_weather": weather_reports.station_daily_weather,
    "phenomena_frequency": weather_reports.phenomena_frequency,
    "weather_observation_gaps": weather_reports.weather_observation_gaps,
    "temperature_jumps": weather_reports.temperature_jumps,
    "wind_episodes": weather_reports.wind_episodes,
    "hourly_weather_grid": weather_reports.hourly_weather_grid,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["flight_records", "airport_directory", "weather_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["cancellation_weather_summary", "build_weather_history", "build_completed_flights"])
def test_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    df = QUERIES[name](spark, path)
    cols = [c for c in df.columns if not (name == "build_weather_history" and c == "processed_dttm")]
    got = _bag(df.select(*cols).collect())
    want = _bag(_duck(path).execute(MARTS_SQL[name]).fetchall())
    assert got == want


@pytest.mark.parametrize(
    "name",
    ["cancelled_with_weather", "build_cancelled_flights", "weather_delay_summary", "completed_with_departure_weather",
     "wind_band_cancellation_rate", "cancellations_by_phenomenon", "freezing_weather_delays", "weather_coverage",
     "storm_day_cancellation_lift", "completed_then_cancelled", "unknown_origin_codes", "station_daily_weather",
     "phenomena_frequency", "weather_observation_gaps", "temperature_jumps", "wind_episodes", "hourly_weather_grid"],
)
def test_more_marts_match_sql(spark, data_root, name):
    path = f"{data_root}/sf0.001"
    got = _bag(QUERIES[name](spark, path).collect())
    want = _bag(_duck(path).execute(MARTS_SQL[name]).fetchall())
    assert got == want
