"""Files that arrive one after another. All flights, airports and observations here are made up for these tests."""

import datetime as dt
import os

from skyledger import schemas
from skyledger.plans import partial_reports

COLUMNS = schemas.FLIGHT_REPORT.fieldNames()
FEB, MAR, APR = (dt.datetime(2024, m, 5, 3) for m in (2, 3, 4))


def flight(number, cancelled=0, delay=5, **other):
    row = dict.fromkeys(COLUMNS, "") | dict(year=2024, month=1, flight_dt="01/10/2024", carrier_code="XX", carrier_flight_num=number, origin_code="AAA", dest_code="BBB")
    row |= dict(scheduled_dep_tm="1200", cancelled_flg=cancelled, weather_delay_min=delay, carrier_delay_min=0, nas_delay_min=0, security_delay_min=0, late_aircraft_delay_min=0)
    return row | other


def put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def put_flights(inbox, arrived, rows, columns=COLUMNS):
    text = "\n".join([",".join(columns), *[",".join(str(r[c]) for c in columns) for r in rows], ""])
    put(f"{inbox}/flights/arrived_at={arrived:%Y%m%dT%H%M%S.000000}/report.csv", text)


def put_weather(inbox, arrived, observations):
    head = ["# x"] * 6 + ['"h"']
    lines = head + [o if o.startswith('"') or not o else ";".join(f'"{x}"' for x in [*o.split(","), "", "", "", "", "12", "", "rain", ""]) for o in observations]
    put(f"{inbox}/weather/arrived_at={arrived:%Y%m%dT%H%M%S.000000}/file_name=KAAA_weather.csv/part.txt", "".join(f"{x}\n" for x in lines))


def put_airports(inbox):
    row = dict.fromkeys(schemas.AIRPORT_DIRECTORY.fieldNames(), "") | dict(icao_code="KAAA", iata_code="AAA", type="large_airport", name="A", iso_country="US", iso_region="US-NY", time_zone="America/New_York")
    put(f"{inbox}/airports/all.csv", ",".join(row) + "\n" + ",".join(row.values()) + "\n")


def report(df):
    return {(r.source, r.icao_code, r.arrived_at): tuple(r)[3:] for r in df.collect()}


def test_reports_without_some_columns(spark, scratch):
    put_flights(scratch, FEB, [flight("1", tail_num="T1", distance=7)], [c for c in COLUMNS if c not in ("tail_num", "distance", "dest_city_name")])
    put_flights(scratch, MAR, [flight("2", tail_num="T2", distance="", dest_city_name='""')])
    rows = partial_reports.stage_reports(spark, f"{scratch}/flights", f"{scratch}/warehouse").collect()
    assert {r.carrier_flight_num: (r.tail_num, r.distance, r.dest_city_name) for r in rows} == {"1": ("", 0, None), "2": ("T2", None, "")}
