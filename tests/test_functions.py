import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions import flights as ff
from skyledger.functions import time as ft
from skyledger.functions.text import normalise_phenomenon


def test_zone_shift_both_directions(spark):
    df = spark.createDataFrame(
        [("01/15/2024", "0830", "America/Anchorage"), ("1/15/2024", "0830", "Asia/Kolkata")],
        "d string, t string, tz string",
    )
    wall = ft.flight_wall_time("d", "t")
    out = df.select(
        ft.shift_zone(wall, F.col("tz"), "to_utc").alias("utc"),
        ft.shift_zone(wall, F.col("tz"), "as_written").alias("asw"),
    ).collect()
    assert out[0]["utc"] == dt.datetime(2024, 1, 15, 17, 30)
    assert out[0]["asw"] == dt.datetime(2024, 1, 14, 23, 30)
    assert out[1]["utc"] == dt.datetime(2024, 1, 15, 3, 0)
    assert out[1]["asw"] == dt.datetime(2024, 1, 15, 14, 0)


def test_skipped_wall_time_takes_offset_before_change(spark):
    df = spark.createDataFrame([("03/10/2024", "0230"), ("03/10/2024", "0330")], "d string, t string")
    out = df.select(ft.wall_to_utc(ft.flight_wall_time("d", "t"), F.lit("America/Chicago")).alias("u")).collect()
    assert [r["u"] for r in out] == [dt.datetime(2024, 3, 10, 8, 30)] * 2


def test_malformed_times_fail(spark):
    import pytest

    for d, t in [("1/5/2024 12:00:00 AM", "0000"), ("01/05/2024", "2400")]:
        df = spark.createDataFrame([(d, t)], "d string, t string")
        with pytest.raises(Exception):
            df.select(ft.flight_wall_time("d", "t")).collect()


def test_half_even_integer_cast(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (2.7,), (None,)], "x double")
    assert [r[0] for r in df.select(ff.to_int_half_even("x")).collect()] == [2, 4, -2, 3, None]


def test_half_even_integer_cast_makes_no_decimals(spark):
    values = [0.5, -0.5, 1.5, 0.49999999999999994, 2.4999999999999996, -1.5000000000000002, 2147483646.5, -2147483648.0, 1e-300, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(ff.to_int_half_even("x").alias("n"))
    assert [r.n for r in df.collect()] == [round(v) for v in values]
    assert "bround" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_total_delay_and_reason_labels(spark):
    causes = [c for c, _ in ff.DELAY_REASON_LABELS]
    df = spark.createDataFrame(
        [(5, 10, 0, 0, 0), (5, None, 0, 0, 7), (None, None, None, None, None)],
        ", ".join(f"{c} int" for c in causes),
    )
    out = df.select(ff.total_delay(*causes).alias("t"), ff.delay_reasons().alias("r")).collect()
    assert (out[0]["t"], out[0]["r"]) == (15, "Carrier Weather ")
    assert (out[1]["t"], out[1]["r"]) == (None, "Carrier Late_aircraft")
    assert (out[2]["t"], out[2]["r"]) == (None, "")


def test_interval_end_is_half_open(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 2, 5, 3, 0),), (dt.datetime(2024, 2, 5, 3, 4, 59, 999999),), (dt.datetime(2024, 2, 5, 3, 5),)],
        "ts timestamp",
    )
    out = [r[0] for r in df.select(ft.interval_end("ts")).collect()]
    assert out == [dt.datetime(2024, 2, 5, 3, 5), dt.datetime(2024, 2, 5, 3, 5), dt.datetime(2024, 2, 5, 3, 10)]


def test_cancellation_reason_is_exact(spark):
    df = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("",), (None,), ("a",)], "c string")
    out = [r[0] for r in df.select(ff.cancellation_reason("c")).collect()]
    assert out == ["carrier", "weather", "technical", "other", None, None, None]


def test_phenomenon_normalisation(spark):
    df = spark.createDataFrame([("  Light  SNOW\t ",), ("light snow",), ("",), (None,)], "p string")
    out = [r[0] for r in df.select(normalise_phenomenon("p")).collect()]
    assert out == ["light snow", "light snow", "", None]
