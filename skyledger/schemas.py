"""Declared schemas of every warehouse table. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()
NTZ = T.TimestampNTZType()


def _struct(spec: str) -> T.StructType:
    kinds = {"STRING": S, "INT": I, "DOUBLE": D, "TIMESTAMP": TS, "TIMESTAMP_NTZ": NTZ, "BIGINT": T.LongType(), "BOOLEAN": T.BooleanType(), "BINARY": T.BinaryType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, kinds[kind], True))
    return T.StructType(fields)


# Landing table of the airport directory file (eleven report columns + load stamp).
AIRPORT_DIRECTORY = _struct(
    "icao_code STRING, iata_code STRING, type STRING, name STRING, elevation_ft INT,"
    "iso_country STRING, iso_region STRING, region_name STRING, city_name STRING,"
    "city_code STRING, time_zone STRING"
)
LANDED_AIRPORTS = T.StructType(AIRPORT_DIRECTORY.fields + [T.StructField("processed_dttm", TS)])

# The thirty positional columns of a monthly on-time report file.
FLIGHT_REPORT = _struct(
    "year INT, month INT, flight_dt STRING, carrier_code STRING, tail_num STRING,"
    "carrier_flight_num STRING, origin_code STRING, origin_city_name STRING, dest_code STRING,"
    "dest_city_name STRING, scheduled_dep_tm STRING, actual_dep_tm STRING, dep_delay_min DOUBLE,"
    "dep_delay_group_num DOUBLE, wheels_off_tm STRING, wheels_on_tm STRING,"
    "scheduled_arr_tm STRING, actual_arr_tm STRING, arr_delay_min DOUBLE,"
    "arr_delay_group_num DOUBLE, cancelled_flg DOUBLE, cancellation_code STRING,"
    "flights_cnt DOUBLE, distance DOUBLE, distance_group_num DOUBLE, carrier_delay_min DOUBLE,"
    "weather_delay_min DOUBLE, nas_delay_min DOUBLE, security_delay_min DOUBLE,"
    "late_aircraft_delay_min DOUBLE"
)
LANDED_FLIGHTS = T.StructType(FLIGHT_REPORT.fields + [T.StructField("processed_dttm", TS)])

# Measures that arrive as doubles and are staged as integers.
FLIGHT_MEASURES = [f.name for f in FLIGHT_REPORT.fields if f.dataType == D]
# Values that the landing table gives to columns a report file lacks; the others become NULL.
FLIGHT_DEFAULTS = {c: "0" for c in FLIGHT_MEASURES} | {
    c: "''" for c in (
        "carrier_code", "tail_num", "carrier_flight_num", "scheduled_dep_tm", "actual_dep_tm", "wheels_off_tm",
        "wheels_on_tm", "scheduled_arr_tm", "actual_arr_tm", "cancellation_code",
    )
}
FLIGHT_KEY = ["flight_dt", "scheduled_dep_tm", "carrier_code", "carrier_flight_num"]
DELAY_CAUSES = [
    "carrier_delay_min",
    "weather_delay_min",
    "nas_delay_min",
    "security_delay_min",
    "late_aircraft_delay_min",
]

STAGED_FLIGHTS = T.StructType(
    [T.StructField(f.name, I if f.dataType == D else f.dataType) for f in FLIGHT_REPORT.fields]
    + [T.StructField("processed_dttm", TS)]
)

# What each accepted load gave for each flight, stored per load.
LOAD_VERSIONS = T.StructType([*STAGED_FLIGHTS.fields, T.StructField("landed_at", TS), T.StructField("load", S)])

# Files taken in, with what became of them.
TAKEN_FILES = _struct(
    "source STRING, icao_code STRING, arrived_at TIMESTAMP, data_rows BIGINT, accepted BOOLEAN,"
    "new_keys BIGINT, changed_keys BIGINT, applied BOOLEAN"
)
FILE_KEY = ["source", "icao_code", "arrived_at"]

# Counts and sketches of an airport's flights in one month.
MONTH_SUMMARIES = _struct(
    "origin_code STRING, flights BIGINT, cancelled BIGINT, weather_cancelled BIGINT, tails BINARY, delays BINARY,"
    "year INT, month INT"
)

# How many rows of a flight month each load landed.
LANDED_COUNTS = _struct("year INT, month INT, processed_dttm TIMESTAMP, rows BIGINT")

WEATHER_LINES = _struct("file_name STRING, delivered_at TIMESTAMP, line_no INT, line STRING")

LANDED_WEATHER = _struct(
    "icao_code STRING, local_time TIMESTAMP, temperature DOUBLE, w_speed DOUBLE,"
    "max_gws DOUBLE, w_phenomena STRING, processed_dttm TIMESTAMP"
)
# The same with the delivery that each staged row comes from.
STAGED_WEATHER = T.StructType([*LANDED_WEATHER.fields, T.StructField("delivered_at", TS)])
# Landed lines before they are numbered: the split of the file they stand in, and their order in it.
SPLIT_LINES = _struct(
    "file_name STRING, delivered_at TIMESTAMP, path STRING, split_start BIGINT, line STRING, seq BIGINT, _batch INT"
)
WEATHER_KEY = ["icao_code", "local_time"]
WEATHER_MEASURES = ["temperature", "w_speed", "max_gws", "w_phenomena"]

AIRPORT_DIMENSION = _struct(
    "airport_rk STRING, icao_code STRING, iata_code STRING, airport_type_code STRING,"
    "airport_nm STRING, elevation_ft DOUBLE, country_iso_code STRING, region_iso_code STRING,"
    "region_nm STRING, city_nm STRING, city_code STRING, time_zone STRING, processed_dttm TIMESTAMP"
)
# Declared widths of the dimension's string columns (characters).
AIRPORT_WIDTHS = {
    "airport_rk": 10,
    "icao_code": 10,
    "iata_code": 10,
    "airport_type_code": 30,
    "airport_nm": 100,
    "country_iso_code": 10,
    "region_iso_code": 100,
    "region_nm": 100,
    "city_nm": 100,
    "city_code": 10,
    "time_zone": 100,
}

COMPLETED_FLIGHTS = _struct(
    "carrier_flight_num STRING, flight_dttm_local TIMESTAMP, origin_airport_dk STRING,"
    "dest_airport_dk STRING, carrier_code STRING, tail_num STRING, distance_m DOUBLE,"
    "dep_delay_min INT, delay_reasons_code STRING, processed_dttm TIMESTAMP_NTZ"
)
COMPLETED_KEY = ["carrier_flight_num", "flight_dttm_local", "origin_airport_dk", "carrier_code"]

# Minutes by cause of each completed flight, kept beside the fact.
COMPLETED_CAUSES = T.StructType([f for f in COMPLETED_FLIGHTS.fields if f.name in COMPLETED_KEY] + [T.StructField(c, I) for c in DELAY_CAUSES])

CANCELLED_FLIGHTS = _struct(
    "carrier_flight_num STRING, sched_dttm_local TIMESTAMP, origin_airport_dk STRING,"
    "dest_airport_dk STRING, carrier_code STRING, cancellation_code STRING,"
    "processed_dttm TIMESTAMP_NTZ"
)
CANCELLED_KEY = ["carrier_flight_num", "sched_dttm_local", "origin_airport_dk"]

QUARANTINED_LINES = T.StructType(
    [T.StructField("file_name", S), T.StructField("delivered_at", TS), T.StructField("line_no", I), T.StructField("line", S), T.StructField("problem", S)]
)

WEATHER_HISTORY = _struct(
    "airport_rk STRING, w_speed DOUBLE, max_gws DOUBLE, t_deg DOUBLE, w_phenomena STRING,"
    "valid_from_dttm TIMESTAMP, valid_to_dttm TIMESTAMP, processed_dttm TIMESTAMP"
)
WEATHER_HISTORY_KEY = ["airport_rk", "valid_from_dttm"]
