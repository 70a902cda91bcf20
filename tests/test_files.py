"""Raw delivery files round-trip through the readers."""

import os

import pytest
from pyspark.sql import functions as F
from skyledger.sources import station_files as sf
from skyledger.sources.declared import DeclaredTable


def test_station_text_files_parse_like_delivered_lines(spark, scratch, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/weather_lines.parquet")
    latest = sf.latest_deliveries(lines)
    folder = os.path.join(scratch, "stations")
    os.makedirs(folder)
    files = sorted({r[0] for r in latest.select("file_name").distinct().collect()})[:3]
    for name in files:
        rows = latest.filter(F.col("file_name") == name).orderBy("line_no").select("line").collect()
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(r[0] for r in rows) + "\n")
    texts = sf.read_station_texts(spark, [os.path.join(folder, n) for n in files])
    cols = ["icao_code", "local_time", "temperature", "w_speed", "max_gws", "w_phenomena"]
    got = sf.observations(texts).select(*cols)
    want = sf.observations(latest.filter(F.col("file_name").isin(files))).select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_large_station_file_is_numbered_across_splits(spark, scratch):
    texts = [f"line {i}" + "\r" * (i % 7 == 0) + "x" * (i % 50) for i in range(1, 3000)] + ["", "last"]
    for name in ("KAAA_weather.csv", "KBBB_weather.csv"):
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write("".join(t + "\n" for t in texts))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = sf.read_station_texts(spark, [f"{scratch}/KAAA_weather.csv", f"{scratch}/KBBB_weather.csv"])
        got = lines.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r.task for r in got}) > 10
    for name in ("KAAA_weather.csv", "KBBB_weather.csv"):
        assert [r.line for r in sorted((r for r in got if r.file_name == name), key=lambda r: r.line_no)] == texts
    assert {r.line_no for r in got} == set(range(1, len(texts) + 1))


def test_declared_defaults_and_widths(spark, scratch):
    schema = spark.createDataFrame([], "a int, b string, c double, d string").schema
    table = DeclaredTable(spark, f"{scratch}/declared", schema, {"b": "''", "c": "0"}, {"d": 3})
    table.insert(spark.createDataFrame([("abc", 1)], "d string, a int"))
    table.insert(spark.createDataFrame([(2, None, None)], "a int, b string, c double"))
    assert sorted(map(tuple, table.read().collect())) == [(1, "", 0.0, "abc"), (2, None, None, None)]
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        table.insert(spark.createDataFrame([("abcd", 3)], "d string, a int"))
    assert table.read().count() == 2
