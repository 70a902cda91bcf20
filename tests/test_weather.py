import datetime as dt

import pytest

from skyledger import schemas
from skyledger.operators.checks import ConstraintViolation
from skyledger.plans import weather
from skyledger.sources import station_files as sf

D1 = dt.datetime(2024, 4, 1, 4)

# A made-up station file: six preamble lines, a header and two observations.
SAMPLE = [
    "# preamble 1", "# preamble 2", "# preamble 3", "# preamble 4", "# preamble 5", "# preamble 6",
    '"time";"temp";"f2";"f3";"f4";"f5";"wind";"gust";"phenomena";"f9"',
    '"2024-01-15 08:00";"-12.0";"";"";"";"";"9";"15";"snow";""',
    '"2024-01-15 09:00";"-11.0";"";"";"";"";"4";"";"";""\r',
    "",
]


def _lines(spark, lines, name="KA00_weather.csv", at=D1):
    return spark.createDataFrame([(name, at, i + 1, l) for i, l in enumerate(lines)], schemas.WEATHER_LINES)


def test_sample_file_lands_two_rows(spark):
    out = sorted(weather.land(_lines(spark, SAMPLE)).collect(), key=lambda r: r.local_time)
    assert [r.icao_code for r in out] == ["KA00", "KA00"]
    assert out[0].max_gws == 15.0 and out[0].w_phenomena == "snow"
    assert out[1].max_gws is None and out[1].w_phenomena is None and out[1].temperature == -11.0


def test_short_line_fails_the_load(spark):
    bad = SAMPLE[:7] + ['"2024-01-15 08:00";"-12.0";"";""']
    with pytest.raises(ConstraintViolation):
        weather.land(_lines(spark, bad))
    probs = [r.problem for r in sf.line_problems(_lines(spark, bad)).collect()]
    assert probs == ["short"]


def test_problem_kinds(spark):
    lines = SAMPLE[:7] + [
        '"2024-13-15 08:00";"1";"";"";"";"";"1";"";"";""',
        '"2024-01-15 08:00";" 1";"";"";"";"";"1";"";"";""',
        '"2024-01-15 08:10";"1";"";"";"";"";"1";"";"";""',
        '"2024-01-15 08:10";"2";"";"";"";"";"1";"";"";""',
    ]
    probs = {r.line_no: r.problem for r in sf.line_problems(_lines(spark, lines)).collect()}
    assert probs == {8: "bad_time", 9: "bad_number", 11: "repeated_time"}


def test_staging_takes_latest_delivery_and_clean_export(spark):
    d2 = D1 + dt.timedelta(days=90)
    later = SAMPLE[:8] + ['"2024-01-15 09:00";"-10.0";"";"";"";"";"5";"";"Snow ";""']
    lines = _lines(spark, SAMPLE).unionByName(_lines(spark, later, at=d2))
    staged = {r.local_time.hour: r for r in weather.stage(lines).collect()}
    assert staged[9].temperature == -10.0 and staged[9].w_phenomena == "Snow "
    assert staged[8].temperature == -12.0
    clean = [r.clean_line for r in sf.clean_export_lines(_lines(spark, SAMPLE)).orderBy("line_no").collect()]
    assert clean == ["KA00;2024-01-15 08:00;-12.0;9;15;snow", "KA00;2024-01-15 09:00;-11.0;4;;"]


def test_history_gust_default_and_open_end(spark):
    dim = spark.createDataFrame(
        [("KA00", "KA00", "A00", "t", "n", 1.0, "US", "R", "r", "c", None, "America/Anchorage", None)],
        schemas.AIRPORT_DIMENSION,
    )
    h = sorted(weather.history(weather.stage(_lines(spark, SAMPLE)), dim).collect(), key=lambda r: r.valid_from_dttm)
    assert [r.airport_rk for r in h] == ["A00", "A00"]
    assert h[0].valid_from_dttm == dt.datetime(2024, 1, 15, 17, 0)
    assert h[0].valid_to_dttm == h[1].valid_from_dttm
    assert h[1].valid_to_dttm == dt.datetime(5999, 1, 1)
    assert h[1].max_gws == 0.0
