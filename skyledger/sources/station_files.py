"""Station weather files: preamble skipping, field picking, typing, export.

A delivered file arrives as rows (file_name, delivered_at, line_no, line).
Because every line carries its number, skipping the preamble is a filter and
the whole parse is one narrow projection: files of any size are parsed in
parallel, never as a whole text in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import empty_to_null, field, null_safe_concat_ws, split_fields, strip_quotes
from ..operators.sizing import bounded_broadcast
from ..session import checkpoint_root

# Lines 1..SKIP_LINES of a file are the preamble (six lines) and the header.
SKIP_LINES = 7
# 0-based positions of local time, temperature, wind, gust and phenomena.
KEPT_FIELDS = (0, 1, 6, 7, 8)
MIN_FIELDS = 9
TIME_FORMAT = "yyyy-MM-dd HH:mm"
# An optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
FILE_SUFFIX = "_weather.csv"


def station_of(file_name) -> F.Column:
    """ICAO code of a station file: the name before '_weather.csv'."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(col, r"^(.*)_weather\.csv$", 1)


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest delivery."""
    latest = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(latest, ["file_name", "delivered_at"], "left_semi")


def data_lines(lines: DataFrame, skip: int = SKIP_LINES) -> DataFrame:
    """Lines after the preamble and header that are not empty."""
    return lines.filter((F.col("line_no") > skip) & (F.col("line") != ""))


def parse_lines(lines: DataFrame, skip: int = SKIP_LINES) -> DataFrame:
    """Parse data lines into typed observations plus a `problem` column.

    problem is NULL for a loadable line, else 'short', 'bad_time' or
    'bad_number' (first failing rule). Typed columns are computed with
    `try_` functions so that the report can be produced; loads refuse any
    problem before writing.
    """
    d = data_lines(lines, skip)
    parts = split_fields(strip_quotes("line"))
    d = d.withColumn("_f", parts)
    f = [field("_f", i) for i in KEPT_FIELDS]
    number_ok = [f_i.isNull() | (f_i == "") | f_i.rlike(DECIMAL_PATTERN) for f_i in f[1:4]]
    ts = F.try_to_timestamp(f[0], F.lit(TIME_FORMAT))
    problem = (
        F.when(F.size("_f") < MIN_FIELDS, F.lit("short"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(~(number_ok[0] & number_ok[1] & number_ok[2]), F.lit("bad_number"))
    )

    def num(c):
        return F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))

    return d.select(
        "file_name",
        "delivered_at",
        "line_no",
        "line",
        station_of("file_name").alias("icao_code"),
        ts.alias("local_time"),
        num(f[1]).alias("temperature"),
        num(f[2]).alias("w_speed"),
        num(f[3]).alias("max_gws"),
        empty_to_null(f[4]).alias("w_phenomena"),
        problem.alias("problem"),
    )


def line_problems(lines: DataFrame, skip: int = SKIP_LINES) -> DataFrame:
    """Quarantine report: every data line that would fail a weather load.

    Lines repeating an earlier (station, time) of the same delivery are
    reported as 'repeated_time'; the first occurrence stays clean.
    """
    p = parse_lines(lines, skip)
    w = Window.partitionBy("file_name", "delivered_at", "local_time").orderBy("line_no")
    seen = F.when(F.col("local_time").isNotNull(), F.row_number().over(w))
    p = p.withColumn(
        "problem", F.coalesce(F.col("problem"), F.when(seen > 1, F.lit("repeated_time")))
    )
    return p.filter(F.col("problem").isNotNull()).select(
        "file_name", "delivered_at", "line_no", "line", "problem"
    )


def observations(lines: DataFrame, skip: int = SKIP_LINES) -> DataFrame:
    """Typed observations of every delivery (file_name, delivered_at kept)."""
    return parse_lines(lines, skip).select(
        "file_name",
        "delivered_at",
        "line_no",
        "icao_code",
        "local_time",
        "temperature",
        "w_speed",
        "max_gws",
        "w_phenomena",
    )


def clean_export_lines(lines: DataFrame, skip: int = SKIP_LINES) -> DataFrame:
    """Cleaned records: station first, then the five kept fields, ';'-joined.

    Empty fields stay empty text. line_no is the 1-based position among the
    station's exported lines.
    """
    d = data_lines(lines, skip).withColumn("_f", split_fields(strip_quotes("line")))
    icao = station_of("file_name")
    clean = null_safe_concat_ws(";", icao, *[field("_f", i) for i in KEPT_FIELDS])
    w = Window.partitionBy("file_name").orderBy("line_no")
    return d.select(
        icao.alias("icao_code"),
        F.row_number().over(w).cast("int").alias("line_no"),
        clean.alias("clean_line"),
    )


def write_clean_export(df: DataFrame, path: str) -> None:
    """One headerless text output per station, overwriting only the stations written."""
    (
        df.repartition("icao_code")
        .sortWithinPartitions("icao_code", "line_no")
        .select("icao_code", "clean_line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("icao_code")
        .text(path)
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, delivered_at, line_no, line) of texts that were read in splits.

    `lines` also has path, split_start and seq, which rises along each split.
    It must be stored: counted again from the files, seq could differ. Lines
    are counted per split and the counts added up in the order of the splits,
    so a file of any size is numbered without passing through one task.
    """
    split = ["path", "split_start"]
    counts = lines.groupBy(*split).agg(F.min("seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    numbered = lines.join(bounded_broadcast(counts.select(*split, shift.alias("_shift"))), split)
    return numbered.select("file_name", "delivered_at", (F.col("seq") + F.col("_shift")).cast("int").alias("line_no"), "line")


def read_station_texts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Raw station files from storage as (file_name, delivered_at, line_no, line).

    The file's modification time stands in for its delivery time.
    """
    checkpoint_root(spark)
    raw = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    return number_lines(raw.checkpoint(eager=True))
