"""Load-level, leg-level and station-file reports against their DuckDB statements."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from skyledger.plans import flight_reports, jobs, network, weather_reports
from skyledger.plans.loads_sql import LOADS_SQL, STAMPED_SQL, STREAMS_SQL

QUERIES = {
    "late_aircraft_chains": flight_reports.late_aircraft_chains,
    "top_delayed_routes": flight_reports.top_delayed_routes,
    "flight_revision_log": flight_reports.flight_revision_log,
    "flight_load_reconciliation": flight_reports.flight_load_reconciliation,
    "local_time_anomalies": flight_reports.local_time_anomalies,
    "station_file_profile": weather_reports.station_file_profile,
    "weather_revisions": weather_reports.weather_revisions,
    "late_weather_observations": weather_reports.late_weather_observations,
    "land_flight_month": jobs.land_flight_month,
    "weather_history_batch_scope": jobs.weather_history_batch_scope,
    "stage_weather": jobs.stage_weather,
    "land_weather_stations": jobs.land_weather_stations,
    "build_airport_dimension": jobs.build_airport_dimension,
    "land_airport_directory": jobs.land_airport_directory,
    "stage_flights": jobs.stage_flights,
    "replay_flight_intervals": jobs.replay_flight_intervals,
    "completed_flights_as_written": jobs.completed_flights_as_written,
    "refresh_marts": jobs.refresh_marts,
    "export_clean_station_files": jobs.export_clean_station_files,
    "airport_width_violations": jobs.airport_width_violations,
    "weather_malformed_lines": jobs.weather_malformed_lines,
    "hub_reachability": network.hub_reachability,
    "route_network_components": network.route_network_components,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


SLOW = {"replay_flight_intervals"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - SLOW))
def test_matches_sql(spark, data_root, folder, name):
    _compare(spark, f"{data_root}/{folder}", name)


def test_replay_matches_sql(spark, data_root):
    _compare(spark, f"{data_root}/sf0.001", "replay_flight_intervals")


def test_bad_lines_and_wide_values_match_sql(spark, scratch, data_root):
    """Made-up bad station lines and an over-wide directory row, checked on both sides."""
    import datetime as dt
    import os

    from skyledger import schemas

    folder = os.path.join(scratch, "bad")
    src = f"{data_root}/sf0.001"
    spark.read.parquet(f"{src}/flight_records.parquet").write.parquet(f"{folder}/flight_records.parquet")
    at = dt.datetime(2024, 4, 1, 4)
    header = ['# p'] * 6 + ['"local_time";"t";"a";"b";"c";"d";"w";"g";"ph";"cl"']
    # Made up for the test: one clean line, then lines with each kind of problem.
    body = [
        '"2024-01-01 00:00";"1.0";"";"";"";"";"3";"";"";"x"',
        '"2024-01-01 00:10";"1.0";"";""',
        '"2024-02-30 00:20";"1.0";"";"";"";"";"3";"";"";"x"',
        '"2024-01-01 00:30";"1,0";"";"";"";"";"3";"";"";"x"',
        '"2024-01-01 00:40";"1.0";"";"";"";"";" 3";"";"";"x"',
        '"2024-01-01 00:00";"2.0";"";"";"";"";"3";"";"";"x"',
        "",
    ]
    rows = [("KBAD_weather.csv", at, i + 1, line) for i, line in enumerate(header + body)]
    spark.createDataFrame(rows, schemas.WEATHER_LINES).write.parquet(f"{folder}/weather_lines.parquet")
    directory = spark.read.parquet(f"{src}/airport_directory.parquet")
    wide = spark.createDataFrame(
        [("KWIDE", "WDE", "x" * 31, "n" * 101, 1, "US", "US-AK", "r", "c", "CITYCODE123", "UTC")],
        schemas.AIRPORT_DIRECTORY,
    )
    directory.unionByName(wide).write.parquet(f"{folder}/airport_directory.parquet")
    for name in ["weather_malformed_lines", "airport_width_violations"]:
        _compare(spark, folder, name, expect_rows=True)


def _compare(spark, path, name, expect_rows=False):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["flight_records", "airport_directory", "weather_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    df = QUERIES[name](spark, path)
    if name in STAMPED_SQL:
        df = df.drop("processed_dttm")
    sql = {**LOADS_SQL, **STAMPED_SQL, **STREAMS_SQL}[name]
    got = _bag(df.collect())
    assert got == _bag(con.execute(sql).fetchall())
    if expect_rows:
        assert sum(got.values()) > 0
