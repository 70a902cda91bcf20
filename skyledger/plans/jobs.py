"""Warehouse jobs that write tables: landing, dimension, staging, facts, marts.

Each job validates its batch before the first write and publishes through
`Warehouse`, so a failed check leaves the previous table in place and
rerunning a job with the same input leaves the tables unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.time import in_interval
from ..operators.checks import require_valid
from ..operators.sizing import fits_broadcast
from ..session import new_run_root, stored
from ..sources import inputs
from ..sources import station_files as sf
from ..sources.warehouse import Warehouse
from . import airports, flights, weather
from .model import Model

log = logging.getLogger(__name__)

STG_FLIGHTS, COMPLETED, CANCELLED = "stg_flights", "dds_completed_flights", "dds_cancelled_flights"
STG_WEATHER, DDS_WEATHER, DDS_AIRPORT = "stg_weather", "dds_weather", "dds_airport"
QUARANTINE = "quarantined_weather_lines"
BASE_MART, WEATHER_MART = "dm_cancelled_base", "dm_cancelled_with_weather"


def _warehouse(spark: SparkSession, root: str | None, label: str) -> Warehouse:
    return Warehouse(spark, root or new_run_root(spark, label))


# -- landing ---------------------------------------------------------------------
def land_airport_directory(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the directory under its eleven-column schema, replacing the previous landing."""
    wh = _warehouse(spark, root, "land-airports")
    wh.replace("ods_airport", airports.land(inputs.airport_directory(spark, data_dir)))
    return wh.read("ods_airport", schemas.LANDED_AIRPORTS)


def land_flight_month(spark: SparkSession, data_dir: str, period: str = "2024-03", root: str | None = None) -> DataFrame:
    """Land one month's report file: the first load stamped in the month after `period`."""
    wh = _warehouse(spark, root, "land-flights")
    fr = inputs.flight_records(spark, data_dir)
    start = F.add_months(F.to_timestamp(F.lit(period), "yyyy-MM"), 1)
    window = (F.col("processed_dttm") >= start) & (F.col("processed_dttm") < F.add_months(start, 1))
    stamp = fr.filter(window).agg(F.min("processed_dttm").alias("_stamp"))
    # The file's rows: an equi-join with the single located stamp.
    rows = fr.join(F.broadcast(stamp), F.col("processed_dttm") == F.col("_stamp"), "left_semi")
    wh.replace("ods_flights", rows)
    return wh.read("ods_flights", schemas.LANDED_FLIGHTS)


def land_weather_stations(
    spark: SparkSession, data_dir: str, stations: Sequence[str] | None = None, root: str | None = None
) -> DataFrame:
    """Land the latest delivered file of each requested station, replacing the landing table."""
    wh = _warehouse(spark, root, "land-weather")
    rows = weather.land(inputs.weather_lines(spark, data_dir), stations)
    wh.replace("ods_weather", rows)
    return wh.read("ods_weather", schemas.LANDED_WEATHER)


def export_clean_station_files(
    spark: SparkSession, data_dir: str, stations: Sequence[str] | None = None, root: str | None = None
) -> DataFrame:
    """Write each station's cleaned ';' export (no header, one output per station)."""
    wh = _warehouse(spark, root, "export-weather")
    latest = sf.latest_deliveries(weather.requested_lines(inputs.weather_lines(spark, data_dir), stations))
    clean = sf.clean_export_lines(latest).checkpoint(eager=True)
    sf.write_clean_export(clean, wh.path("clean_station_files"))
    return clean


# -- dimension ---------------------------------------------------------------------
def airport_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the would-be dimension longer than its declared width."""
    return airports.dimension_width_violations(Model(spark, data_dir).dimension).select(
        "airport_rk", "column_name", "value_length", "width_limit"
    )


def build_airport_dimension(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build and publish the airport dimension after its width and key checks."""
    wh = _warehouse(spark, root, "airport-dim")
    dim = airports.checked_dimension(inputs.airport_directory(spark, data_dir))
    wh.replace(DDS_AIRPORT, dim)
    return wh.read(DDS_AIRPORT, schemas.AIRPORT_DIMENSION)


# -- flights -----------------------------------------------------------------------
def _upsert_staging(wh: Warehouse, batch: DataFrame) -> None:
    wh.upsert(STG_FLIGHTS, batch, schemas.FLIGHT_KEY, ["year", "month"], not_null=schemas.FLIGHT_KEY, version="processed_dttm")


def _upsert_fact(wh: Warehouse, name: str, rows: DataFrame, keys: list[str], ts: str) -> None:
    rows = rows.withColumn("flight_month", flights.flight_month(ts))
    wh.upsert(name, rows, keys, ["flight_month"], not_null=keys, version="processed_dttm")


def stage_flights(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply every accepted load to the keyed staging history; rejected loads are reported."""
    wh = _warehouse(spark, root, "stage-flights")
    fr = inputs.flight_records(spark, data_dir)
    # Computed once: reported here and reused by staging (a small table).
    rejected = flights.rejected_loads(fr).checkpoint(eager=True)
    for r in rejected.collect():
        log.warning("flight load %s rejected: a key carries differing rows", r["processed_dttm"])
    _upsert_staging(wh, flights.stage(flights.accepted_rows(fr, rejected)))
    return wh.read(STG_FLIGHTS, schemas.STAGED_FLIGHTS)


def build_completed_flights(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Completed-flights fact (UTC departure, summed cause delay, reasons), upserted by key."""
    wh = _warehouse(spark, root, "completed")
    _upsert_fact(wh, COMPLETED, Model(spark, data_dir).completed, schemas.COMPLETED_KEY, "flight_dttm_local")
    return wh.read(COMPLETED, schemas.COMPLETED_FLIGHTS)


def build_cancelled_flights(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cancelled-flights fact (UTC scheduled departure, cancellation code), upserted by key."""
    wh = _warehouse(spark, root, "cancelled")
    _upsert_fact(wh, CANCELLED, Model(spark, data_dir).cancelled, schemas.CANCELLED_KEY, "sched_dttm_local")
    return wh.read(CANCELLED, schemas.CANCELLED_FLIGHTS)


def completed_flights_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-flights fact with the zone shift applied in the reversed direction (parity)."""
    return Model(spark, data_dir, direction="as_written").completed


# -- weather -----------------------------------------------------------------------
def _weather_month(df: DataFrame) -> DataFrame:
    return df.withColumn("obs_month", F.date_format("local_time", "yyyy-MM"))


def stage_weather(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every delivery, in delivery order, into the keyed weather staging.

    A delivery with a bad line is rejected as a whole. Its bad lines are
    written to the quarantine table and the delivery is reported.
    """
    wh = _warehouse(spark, root, "stage-weather")
    lines = inputs.weather_lines(spark, data_dir)
    report_bad_deliveries(quarantine_lines(wh, lines))
    _upsert_weather(wh, weather.stage(lines))
    return wh.read(STG_WEATHER, schemas.LANDED_WEATHER)


def _upsert_weather(wh: Warehouse, staged: DataFrame, delete_keys: DataFrame | None = None) -> None:
    """Upsert observations by the delivery they come from: an older one never replaces a newer."""
    wh.upsert(
        STG_WEATHER, _weather_month(staged), schemas.WEATHER_KEY, ["obs_month"],
        not_null=schemas.WEATHER_KEY, delete_keys=delete_keys, version="delivered_at",
    )


def quarantine_lines(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Replace the quarantine table with the lines that keep their delivery from loading."""
    wh.replace(QUARANTINE, sf.line_problems(lines))
    return wh.read(QUARANTINE, schemas.QUARANTINED_LINES)


def report_bad_deliveries(bad: DataFrame) -> None:
    """One warning per rejected delivery (their number is bounded by the files delivered)."""
    for r in bad.groupBy("file_name", "delivered_at").agg(F.count(F.lit(1)).alias("n")).collect():
        log.warning("weather delivery %s of %s rejected: %s bad lines", r["delivered_at"], r["file_name"], r["n"])


def weather_malformed_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine data lines that would make a weather load fail."""
    wh = _warehouse(spark, root, "quarantine")
    return quarantine_lines(wh, inputs.weather_lines(spark, data_dir))


def _publish_history(wh: Warehouse, hist: DataFrame, gone: DataFrame | None = None) -> None:
    # Partitioned by airport: recomputing an airport overwrites exactly its rows.
    wh.upsert(DDS_WEATHER, hist, schemas.WEATHER_HISTORY_KEY, ["airport_rk"], not_null=schemas.WEATHER_HISTORY_KEY, delete_keys=gone)


def build_weather_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-airport validity intervals in UTC from the staged observations."""
    wh = _warehouse(spark, root, "weather-history")
    _publish_history(wh, Model(spark, data_dir).weather_history)
    return wh.read(DDS_WEATHER, schemas.WEATHER_HISTORY)


def weather_history_batch_scope(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parity history: intervals computed within each delivery, later deliveries replacing by key."""
    wh = _warehouse(spark, root, "weather-batch-scope")
    m = Model(spark, data_dir)
    hist = weather.history_batch_scope(m.weather_lines, m.dimension, small_dim=m.small_dim)
    require_valid(hist, keys=schemas.WEATHER_HISTORY_KEY, not_null=schemas.WEATHER_HISTORY_KEY, what="weather history")
    wh.replace("dds_weather_batch_scope", hist)
    return wh.read("dds_weather_batch_scope", schemas.WEATHER_HISTORY)


# -- marts -------------------------------------------------------------------------
def cancelled_base(spark: SparkSession, data_dir: str, airports: Sequence[str] | None = None, root: str | None = None) -> DataFrame:
    """Refresh the mart of cancelled flights with origin airport attributes and a reason label."""
    wh = _warehouse(spark, root, "base-mart")
    wh.replace(BASE_MART, Model(spark, data_dir).cancelled_base(airports))
    return wh.read(BASE_MART)


def _refresh_weather_mart(wh: Warehouse, m: Model) -> DataFrame:
    wh.replace(BASE_MART, m.cancelled_base())
    wh.replace(WEATHER_MART, m.weather_mart(wh.read(BASE_MART)))
    return wh.read(WEATHER_MART)


def cancelled_with_weather(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the base mart, then the one with the weather at each cancelled departure."""
    return _refresh_weather_mart(_warehouse(spark, root, "weather-mart"), Model(spark, data_dir))


def refresh_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the base mart, then the weather mart from it; report rows per mart."""
    wh = _warehouse(spark, root, "marts")
    _refresh_weather_mart(wh, Model(spark, data_dir))
    counts = [
        wh.read(name).agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(label).alias("mart"), "rows_written")
        for name, label in [(BASE_MART, "cancelled_base"), (WEATHER_MART, "cancelled_with_weather")]
    ]
    return counts[0].unionByName(counts[1])


# -- replays -----------------------------------------------------------------------
class FlightReplay:
    """Landing, staging and both facts, five-minute interval by interval.

    Progress is recorded per finished interval; a run resumes after the last
    one, and any range can be rerun as a backfill because every write is an
    idempotent keyed upsert.
    """

    PROGRESS = "progress_flight_intervals"

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark, self.wh = spark, Warehouse(spark, root)
        self.landed = inputs.flight_records(spark, data_dir)
        self.dimension = airports.checked_dimension(inputs.airport_directory(spark, data_dir))
        self.dimension = self.dimension.checkpoint(eager=True)
        self.small_dim = fits_broadcast(self.dimension)

    def intervals(self) -> list:
        """Non-empty intervals in order; empty ones would change nothing."""
        starts = self.landed.select(flights.interval_start_of("processed_dttm").alias("s")).distinct()
        return [r["s"] for r in starts.orderBy("s").collect()]

    def finished(self):
        from pyspark.sql import types as T

        done = self.wh.read_appended(self.PROGRESS, T.StructType([T.StructField("interval_end", T.TimestampType())]))
        return done.agg(F.max("interval_end")).first()[0]

    def run_interval(self, start) -> None:
        import datetime as dt

        end = start + dt.timedelta(seconds=300)
        landed = self.landed.filter(in_interval("processed_dttm", start, end))
        rejected = flights.rejected_loads(landed).checkpoint(eager=True)
        for r in rejected.collect():
            log.warning("flight load %s rejected", r["processed_dttm"])
        batch = stored(flights.stage(flights.accepted_rows(landed, rejected)), "interval")
        _upsert_staging(self.wh, batch)
        _upsert_fact(self.wh, COMPLETED, flights.completed_rows(batch, self.dimension, small_dim=self.small_dim),
                     schemas.COMPLETED_KEY, "flight_dttm_local")
        _upsert_fact(self.wh, CANCELLED, flights.cancelled_rows(batch, self.dimension, small_dim=self.small_dim),
                     schemas.CANCELLED_KEY, "sched_dttm_local")
        self.wh.append(self.PROGRESS, self.spark.createDataFrame([(end,)], "interval_end timestamp"))

    def run(self, start=None, end=None) -> None:
        """Run intervals in [start, end); without a range, resume after the last finished one."""
        import datetime as dt

        todo = self.intervals()
        if start is None and end is None:
            last = self.finished()
            todo = [s for s in todo if last is None or s + dt.timedelta(seconds=300) > last]
        else:
            todo = [s for s in todo if (start is None or s >= start) and (end is None or s < end)]
        for s in todo:
            self.run_interval(s)


def replay_flight_intervals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run staging and both facts interval by interval; return the final completed fact."""
    wh = _warehouse(spark, root, "flight-replay")
    FlightReplay(spark, data_dir, wh.root).run()
    return wh.read(COMPLETED, schemas.COMPLETED_FLIGHTS)


class WeatherReplay:
    """Weather landing, staging and history, delivery by delivery (resumable)."""

    PROGRESS = "progress_weather_deliveries"

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark, self.wh = spark, Warehouse(spark, root)
        self.lines = inputs.weather_lines(spark, data_dir)
        self.dimension = airports.checked_dimension(inputs.airport_directory(spark, data_dir))
        self.dimension = self.dimension.checkpoint(eager=True)
        self.small_dim = fits_broadcast(self.dimension)

    def deliveries(self) -> list:
        return [r[0] for r in self.lines.select("delivered_at").distinct().orderBy("delivered_at").collect()]

    def finished(self):
        from pyspark.sql import types as T

        done = self.wh.read_appended(self.PROGRESS, T.StructType([T.StructField("delivered_at", T.TimestampType())]))
        return done.agg(F.max("delivered_at")).first()[0]

    def run_delivery(self, at) -> None:
        """Apply one delivery time; a file with a malformed line is reported and left out,
        as the one-pass build leaves it out."""
        lines = self.lines.filter(F.col("delivered_at") == F.lit(at).cast("timestamp"))
        bad = sf.line_problems(lines).checkpoint(eager=True)
        report_bad_deliveries(bad)
        obs = weather.stage(lines.join(bad.select("file_name").distinct(), "file_name", "left_anti")).checkpoint(eager=True)
        _upsert_weather(self.wh, obs)
        touched = obs.select("icao_code").distinct()
        staged = self.wh.read(STG_WEATHER, schemas.LANDED_WEATHER).join(touched, "icao_code", "left_semi")
        hist = weather.history(staged, self.dimension, small_dim=self.small_dim)
        _publish_history(self.wh, hist)
        self.wh.append(self.PROGRESS, self.spark.createDataFrame([(at,)], "delivered_at timestamp"))

    def run(self) -> None:
        last = self.finished()
        for at in self.deliveries():
            if last is None or at > last:
                self.run_delivery(at)


def replay_weather_deliveries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run weather staging and history delivery by delivery; return the final history."""
    wh = _warehouse(spark, root, "weather-replay")
    WeatherReplay(spark, data_dir, wh.root).run()
    return wh.read(DDS_WEATHER, schemas.WEATHER_HISTORY)
