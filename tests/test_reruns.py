"""Reruns in any order, loads and deliveries that turn bad, and other inputs that once gave wrong tables."""

import datetime as dt
import os
import tempfile

import pytest

from skyledger import schemas
from skyledger.plans import jobs, weather_reports
from skyledger.plans.model import Model

# All flights, airports and observations here are made up for these tests.
HEADER = ["# a", "# b", "# c", "# d", "# e", "# f", '"h"']


def _flight(number, landed, cancelled=0.0, delay=5.0, dest="BBB"):
    row = dict.fromkeys([f.name for f in schemas.LANDED_FLIGHTS.fields])
    row |= dict(year=2024, month=1, flight_dt="01/10/2024", carrier_code="XX", carrier_flight_num=number, origin_code="AAA", dest_code=dest)
    row |= dict(scheduled_dep_tm="1200", cancelled_flg=cancelled, weather_delay_min=delay, carrier_delay_min=0.0, nas_delay_min=0.0, security_delay_min=0.0, late_aircraft_delay_min=0.0, processed_dttm=landed, cancellation_code="B" if cancelled else None)
    return tuple(row.values())


def _lines(observations, delivered, file="KAAA_weather.csv", first=1):
    texts = [f'"{t}";"{temp}";"";"";"";"";"{wind}";"{gust}";"rain"' for t, temp, wind, gust in observations]
    return [(file, delivered, n, x) for n, x in enumerate([*HEADER, *texts], 1) if n >= first]


def _write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out := tempfile.mkdtemp(dir=folder) + "/out")
    part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
    os.link(f"{out}/{part}", f"{folder}/{name}.parquet")


@pytest.fixture()
def inbox(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    airport = dict.fromkeys([f.name for f in schemas.AIRPORT_DIRECTORY.fields]) | dict(icao_code="KAAA", iata_code="AAA", type="large_airport", name="A", iso_country="US", iso_region="US-NY", time_zone="America/New_York")
    _write(spark, [tuple(airport.values())], schemas.AIRPORT_DIRECTORY, folder, "airport_directory")
    return folder


FEB, MAR = dt.datetime(2024, 2, 5, 3), dt.datetime(2024, 3, 5, 3)


def test_rerunning_an_old_interval_changes_nothing(spark, scratch, inbox):
    _write(spark, [_flight("1", FEB, delay=5.0), _flight("2", FEB), _flight("1", MAR, delay=9.0)], schemas.LANDED_FLIGHTS, inbox, "flight_records")
    replay = jobs.FlightReplay(spark, inbox, scratch + "/wh")
    replay.run()
    tables = [(jobs.STG_FLIGHTS, schemas.STAGED_FLIGHTS), (jobs.COMPLETED, schemas.COMPLETED_FLIGHTS)]
    read = lambda: [sorted(map(str, replay.wh.read(*t).collect())) for t in tables]
    before = read()
    replay.run_interval(replay.intervals()[0])
    assert read() == before
    assert {r.carrier_flight_num: r.dep_delay_min for r in replay.wh.read(*tables[1]).collect()} == {"1": 9, "2": 5}


def test_rerunning_an_old_delivery_changes_nothing(spark, scratch, inbox):
    _write(spark, _lines([("2024-01-10 05:00", 1, 2, 3)], FEB) + _lines([("2024-01-10 05:00", 7, 8, 9)], MAR), schemas.WEATHER_LINES, inbox, "weather_lines")
    replay = jobs.WeatherReplay(spark, inbox, scratch + "/wh")
    replay.run()
    replay.run_delivery(replay.deliveries()[0])
    assert [r.t_deg for r in replay.wh.read(jobs.DDS_WEATHER, schemas.WEATHER_HISTORY).collect()] == [7.0]


def test_bad_delivery_is_quarantined_and_reported(spark, scratch, inbox, caplog):
    good = _lines([("2024-01-10 05:00", 1, 2, 3)], FEB)
    bad = [*_lines([("2024-01-10 06:00", 1, 2, 3)], MAR), ("KAAA_weather.csv", MAR, 9, '"short"')]
    _write(spark, good + bad, schemas.WEATHER_LINES, inbox, "weather_lines")
    staged = jobs.stage_weather(spark, inbox, root=scratch + "/wh")
    assert [r.local_time.hour for r in staged.collect()] == [5]
    assert "rejected: 1 bad lines" in caplog.text
    kept = jobs.Warehouse(spark, scratch + "/wh").read(jobs.QUARANTINE, schemas.QUARANTINED_LINES).collect()
    assert [(r.line_no, r.problem) for r in kept] == [(9, "short")]


def test_hourly_grid_of_a_span_without_a_whole_hour(spark, inbox):
    _write(spark, _lines([("2024-01-10 05:10", 1, 2, 3), ("2024-01-10 05:20", 1, 2, 3)], FEB), schemas.WEATHER_LINES, inbox, "weather_lines")
    assert weather_reports.hourly_weather_grid(spark, inbox).count() == 0


def test_two_observations_at_one_instant_fail_every_reader(spark, inbox):
    # 02:30 doesn't exist in New York on that day and becomes 03:30.
    _write(spark, _lines([("2024-03-10 02:30", 1, 2, 3), ("2024-03-10 03:30", 1, 2, 3)], FEB), schemas.WEATHER_LINES, inbox, "weather_lines")
    with pytest.raises(Exception, match="one instant"):
        Model(spark, inbox).weather_history.collect()


def test_reports_leave_out_rejected_deliveries(spark, inbox):
    good = _lines([("2024-01-10 05:00", 1, 2, 3), ("2024-01-10 08:00", 1, 2, 3)], FEB)
    bad = [*_lines([("2024-01-10 05:00", 9, 2, 3), ("2024-01-10 06:00", 1, 2, 3)], MAR), ("KAAA_weather.csv", MAR, 10, '"short"')]
    _write(spark, good + bad, schemas.WEATHER_LINES, inbox, "weather_lines")
    assert weather_reports.weather_revisions(spark, inbox).count() == 0
    assert weather_reports.late_weather_observations(spark, inbox).count() == 0
