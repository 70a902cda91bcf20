"""A warehouse that keeps its tables and takes in new files as they arrive.

Each layer is built from the stored one below it: staging and facts take the
versions of flights that each load gave, which are stored per load; the weather
history is recomputed only for airports that got new observations; marts and
reports read the stored facts and history. A list of the files taken in says
what each did, and keeps a file from being taken twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.time import interval_end
from ..operators.keys import latest_wide_row
from ..operators.sizing import bounded_broadcast, fits_broadcast
from ..session import new_run_root
from ..sources import inputs
from ..sources import station_files as sf
from ..sources.warehouse import Warehouse
from . import airports, flights, jobs, marts, weather, weather_impact
from .model import Model

MART_KEY = schemas.CANCELLED_KEY
LOAD_VERSIONS, FILES = "stg_flight_loads", "taken_files"
FILE_KEY = schemas.FILE_KEY
FACTS = (
    (jobs.COMPLETED, flights.completed_rows, schemas.COMPLETED_KEY, "flight_dttm_local"),
    (jobs.CANCELLED, flights.cancelled_rows, schemas.CANCELLED_KEY, "sched_dttm_local"),
)


class StoredModel(Model):
    """The warehouse model over tables that are already stored."""

    def __init__(self, wh: Warehouse):
        super().__init__(wh.spark, wh.root)
        self.wh = wh

    dimension = property(lambda self: self.wh.read(jobs.DDS_AIRPORT, schemas.AIRPORT_DIMENSION))
    staged = property(lambda self: self.wh.read(jobs.STG_FLIGHTS, schemas.STAGED_FLIGHTS))
    completed = property(lambda self: self.wh.read(jobs.COMPLETED, schemas.COMPLETED_FLIGHTS))
    cancelled = property(lambda self: self.wh.read(jobs.CANCELLED, schemas.CANCELLED_FLIGHTS))
    weather_staged = property(lambda self: self.wh.read(jobs.STG_WEATHER, schemas.LANDED_WEATHER))
    weather_history = property(lambda self: self.wh.read(jobs.DDS_WEATHER, schemas.WEATHER_HISTORY))
    cancelled_with_weather = property(lambda self: self.wh.read(jobs.WEATHER_MART))


def content(columns: Iterable[str]) -> Column:
    """A hash of the columns' values, in which NULL differs from every value."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def count_effects(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per file, how many keys it adds to a table and how many older ones it changes.

    `rows` has a row for each accepted file and key: icao_code, arrived_at,
    version and _content; repeats of a row change no count. `stored` has the
    table's _version and _old content.
    Files count in the order of arrival. One older than what is stored for a
    key does nothing to it.
    """
    before = F.lag("_content").over(Window.partitionBy(*keys).orderBy("arrived_at"))
    rows = rows.join(stored, keys, "left").filter("_version IS NULL OR _version <= version")
    rows = rows.withColumn("_before", F.coalesce(before, "_old"))
    return rows.groupBy("icao_code", "arrived_at").agg(
        F.count(F.when(F.col("_before").isNull(), 1)).alias("new_keys"),
        F.count(F.when(F.col("_before") != F.col("_content"), 1)).alias("changed_keys"),
    )


class StoredWarehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.wh = Warehouse(spark, root)
        self.model = StoredModel(self.wh)

    # -- files taken in ----------------------------------------------------------
    def files(self) -> DataFrame:
        """One row per file taken in; icao_code is '' for flights."""
        return self.wh.read(FILES, schemas.TAKEN_FILES)

    def _untaken(self, files: DataFrame) -> DataFrame:
        """Those of `files` whose rows have not reached all tables."""
        done = self.files().filter("applied").select(*FILE_KEY)
        return files.join(done, FILE_KEY, "left_anti").checkpoint(eager=True)

    def _list(self, files: DataFrame, rejected: DataFrame, effects: DataFrame) -> None:
        """Note what `files` will do, before they do it: a repeated run keeps what the first one noted."""
        fresh = files.join(self.files().select(*FILE_KEY), FILE_KEY, "left_anti")
        rows = fresh.join(rejected.withColumn("_rejected", F.lit(True)), ["icao_code", "arrived_at"], "left").join(effects, ["icao_code", "arrived_at"], "left")
        none = F.lit(0).cast("long")
        self._write_files(rows.select(
            *FILE_KEY, "data_rows", F.col("_rejected").isNull().alias("accepted"),
            F.coalesce("new_keys", none).alias("new_keys"), F.coalesce("changed_keys", none).alias("changed_keys"), F.lit(False).alias("applied"),
        ))

    def _finish(self, files: DataFrame) -> None:
        self._write_files(self.files().join(files.select(*FILE_KEY), FILE_KEY, "left_semi").withColumn("applied", F.lit(True)))

    def _write_files(self, rows: DataFrame) -> None:
        self.wh.upsert(FILES, rows, FILE_KEY, ["source"], not_null=FILE_KEY)

    # -- taking in what has landed -------------------------------------------------
    def take_directory(self, directory: DataFrame) -> None:
        self.wh.replace(jobs.DDS_AIRPORT, airports.checked_dimension(directory))

    def take_flights(self, landed: DataFrame) -> None:
        """Stage the loads that are new and hand their versions to both facts."""
        files = landed.groupBy(F.col(flights.LOAD).alias("arrived_at")).agg(F.count(F.lit(1)).alias("data_rows"))
        files = self._untaken(files.select(F.lit("flights").alias("source"), F.lit("").alias("icao_code"), "*"))
        loads = bounded_broadcast(files.select(F.col("arrived_at").alias(flights.LOAD)))
        landed = landed.join(loads, flights.LOAD, "left_semi")
        rejected = flights.rejected_loads(landed).checkpoint(eager=True)
        accepted = flights.accepted_rows(landed, rejected)
        rows = flights.cast_staged(accepted.withColumn("landed_at", F.col(flights.LOAD)), interval_end(flights.LOAD), ["landed_at"])
        self.wh.replace_partitions(LOAD_VERSIONS, rows.withColumn("load", load_name("landed_at")), ["load"])

        given = self._versions().join(F.broadcast(loads.select(load_name(flights.LOAD).alias("load"))), "load", "left_semi")
        self._list(files, rejected.select(F.lit("").alias("icao_code"), F.col(flights.LOAD).alias("arrived_at")), self._flight_effects(given))
        jobs._upsert_staging(self.wh, latest_wide_row(given, flights.KEY, "landed_at").select(*flights.ALL_COLS))
        dimension = self.model.dimension
        small = fits_broadcast(dimension)
        for name, rows_of, keys, ts in FACTS:
            jobs._upsert_fact(self.wh, name, flights.fact(rows_of(per_interval(given), dimension, small_dim=small), keys), keys, ts)
        self._finish(files)

    def _versions(self) -> DataFrame:
        """What each accepted load gave for each flight, exact repeats included: staged columns, landed_at and load."""
        return self.wh.read_partitions(LOAD_VERSIONS, schemas.LOAD_VERSIONS)

    def _flight_effects(self, given: DataFrame) -> DataFrame:
        values = [c for c in flights.REPORT_COLS if c not in flights.KEY]
        months = F.broadcast(given.select("year", "month").distinct())  # one row per flight month
        stored = self.model.staged.join(months, ["year", "month"], "left_semi")
        stored = stored.select(*flights.KEY, content(values).alias("_old"), F.col(flights.LOAD).alias("_version"))
        rows = given.select(*flights.KEY, F.lit("").alias("icao_code"), F.col("landed_at").alias("arrived_at"), F.col(flights.LOAD).alias("version"), content(values).alias("_content"))
        return count_effects(rows, stored, flights.KEY)

    def take_weather(self, lines: DataFrame) -> None:
        """Stage the deliveries that are new and recompute the history of the airports they touch."""
        per_file = lines.groupBy(*weather.DELIVERY).agg(F.count(F.when((F.col("line_no") > sf.SKIP_LINES) & (F.col("line") != ""), 1)).alias("data_rows"))
        station = sf.station_of("file_name").alias("icao_code")
        files = self._untaken(per_file.select(F.lit("weather").alias("source"), station, F.col("delivered_at").alias("arrived_at"), "data_rows", "file_name"))
        lines = lines.join(bounded_broadcast(files.select("file_name", F.col("arrived_at").alias("delivered_at"))), weather.DELIVERY, "left_semi")
        problems = sf.line_problems(lines).checkpoint(eager=True)
        self.wh.upsert(jobs.QUARANTINE, problems, [*weather.DELIVERY, "line_no"], ["file_name"])
        jobs.report_bad_deliveries(problems)
        bad = problems.select(*weather.DELIVERY).distinct()

        values = schemas.WEATHER_MEASURES
        seen = weather.accepted_observations(lines, bad).checkpoint(eager=True)
        rows = seen.select(*schemas.WEATHER_KEY, F.col("delivered_at").alias("arrived_at"), F.col("delivered_at").alias("version"), content(values).alias("_content"))
        stored = self.wh.read(jobs.STG_WEATHER, schemas.STAGED_WEATHER).select(*schemas.WEATHER_KEY, content(values).alias("_old"), F.col("delivered_at").alias("_version"))
        self._list(files.drop("file_name"), bad.select(station, F.col("delivered_at").alias("arrived_at")), count_effects(rows, stored, schemas.WEATHER_KEY))
        jobs._upsert_weather(self.wh, weather.latest(seen))
        touched = self.model.weather_staged.join(F.broadcast(files.select("icao_code").distinct()), "icao_code", "left_semi")  # one row per station file
        dimension = self.model.dimension
        jobs._publish_history(self.wh, weather.history(touched, dimension, small_dim=fits_broadcast(dimension)))
        self._finish(files)

    def withdraw_load(self, landed_at) -> None:
        """Take a load back: its flights return to what other loads gave, or go.

        The load's own versions are dropped last, so an interrupted run can be
        repeated. A load that was rejected, or withdrawn before, has none.
        """
        withdrawn = F.col("landed_at") == F.lit(landed_at).cast("timestamp")
        keys = self._versions().filter(withdrawn).select("year", "month", *flights.KEY).distinct().checkpoint(eager=True)
        ever = self._versions().join(keys, ["year", "month", *flights.KEY], "left_semi").checkpoint(eager=True)
        left = ever.filter(~withdrawn)
        staged = latest_wide_row(left, flights.KEY, "landed_at").select(*flights.ALL_COLS)
        if keys.isEmpty():
            return
        self.wh.upsert(jobs.STG_FLIGHTS, staged, flights.KEY, ["year", "month"], delete_keys=keys.join(staged, flights.KEY, "left_anti"))
        dimension = self.model.dimension
        small = fits_broadcast(dimension)
        for name, rows_of, fact_key, ts in FACTS:
            month = flights.flight_month(ts)
            rows = flights.fact(rows_of(per_interval(left), dimension, small_dim=small), fact_key).withColumn("flight_month", month).checkpoint(eager=True)
            had = rows_of(ever, dimension, small_dim=small).select(*fact_key, month).distinct()
            self.wh.upsert(name, rows, fact_key, ["flight_month"], delete_keys=had.join(rows, fact_key, "left_anti"))
        self.refresh_marts()
        self.wh.drop_partition(LOAD_VERSIONS, {"load": keys.sparkSession.range(1).select(load_name(F.lit(landed_at).cast("timestamp"))).first()[0]})

    def refresh_marts(self) -> None:
        jobs._refresh_weather_mart(self.wh, self.model)

    # -- what a change did -----------------------------------------------------
    def tables(self) -> dict[str, tuple[DataFrame, list[str]]]:
        """The tables that new files change, with their keys."""
        mart = lambda name: self.wh.read(name) if self.wh.exists(name) else self.wh.spark.createDataFrame([], ", ".join(f"{k} string" for k in MART_KEY))
        m = self.model
        return {
            "stage_flights": (m.staged, schemas.FLIGHT_KEY),
            "stage_weather": (m.weather_staged, schemas.WEATHER_KEY),
            "build_completed_flights": (m.completed, schemas.COMPLETED_KEY),
            "build_cancelled_flights": (m.cancelled, schemas.CANCELLED_KEY),
            "build_weather_history": (m.weather_history, schemas.WEATHER_HISTORY_KEY),
            "cancelled_base": (mart(jobs.BASE_MART), MART_KEY),
            "cancelled_with_weather": (mart(jobs.WEATHER_MART), MART_KEY),
        }

    def fingerprints(self) -> DataFrame:
        """(table_name, key, content): hashes of every row's key and of its other columns but the load stamp."""
        parts = [
            df.select(F.lit(name).alias("table_name"), content(keys).alias("key"), content([c for c in df.columns if c not in (*keys, "processed_dttm")] or keys).alias("content"))
            for name, (df, keys) in self.tables().items()
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def load_name(ts: str | Column) -> Column:
    """Name of the partition that holds what a load gave."""
    return F.date_format(ts, "yyyyMMdd'T'HHmmss.SSSSSS")


def per_interval(versions: DataFrame) -> DataFrame:
    """Of each flight, the version of the last load in each load interval."""
    return latest_wide_row(versions, [*flights.KEY, flights.LOAD], "landed_at")


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per table: rows before and after, and how many keys are new, gone, changed or the same."""
    side = lambda df, at: df.withColumn("side", F.lit(at))
    content_at = lambda at: F.max(F.when(F.col("side") == at, F.col("content")))
    keys = side(before, 0).unionByName(side(after, 1)).groupBy("table_name", "key").agg(content_at(0).alias("old"), content_at(1).alias("new"))
    n = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    old, new = F.col("old"), F.col("new")
    return keys.groupBy("table_name").agg(
        n(old.isNotNull(), "rows_before"), n(old.isNull(), "inserted"), n(new.isNull(), "removed"), n(old != new, "updated"), n(old == new, "unchanged"), n(new.isNotNull(), "rows_after")
    )


def _filled(spark: SparkSession, data_dir: str, root: str | None) -> StoredWarehouse:
    """A stored warehouse with everything that has landed."""
    store = StoredWarehouse(spark, root or new_run_root(spark, "warehouse"))
    store.take_directory(inputs.airport_directory(spark, data_dir))
    store.take_flights(inputs.flight_records(spark, data_dir))
    store.take_weather(inputs.weather_lines(spark, data_dir))
    store.refresh_marts()
    return store


def advance_warehouse(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01", root: str | None = None) -> DataFrame:
    """Bring a stored warehouse up to date with the files that arrived from `cutoff` on; report what changed."""
    store = StoredWarehouse(spark, root or new_run_root(spark, "warehouse"))
    landed, lines = inputs.flight_records(spark, data_dir), inputs.weather_lines(spark, data_dir)
    store.take_directory(inputs.airport_directory(spark, data_dir))
    states = []
    for early in (True, False):
        when = lambda c: (F.col(c) < F.lit(cutoff).cast("timestamp")) == F.lit(early)
        store.take_flights(landed.filter(when("processed_dttm")))
        store.take_weather(lines.filter(when("delivered_at")))
        store.refresh_marts()
        states.append(store.fingerprints().checkpoint(eager=True))
    return changes(*states).drop("removed")


def withdraw_flight_load(spark: SparkSession, data_dir: str, landed_at=None, root: str | None = None) -> DataFrame:
    """Withdraw one wrongly landed load, by default the last before June, and report what changed in each table."""
    store = _filled(spark, data_dir, root)
    if landed_at is None:
        landed = inputs.flight_records(spark, data_dir).filter("processed_dttm < '2024-06-01'")
        landed_at = landed.agg(F.max("processed_dttm")).first()[0]
    before = store.fingerprints().checkpoint(eager=True)
    store.withdraw_load(landed_at)
    changed = changes(before, store.fingerprints().checkpoint(eager=True)).filter("table_name NOT IN ('stage_weather', 'build_weather_history')")
    return changed.select("table_name", "rows_before", "removed", F.col("updated").alias("restored"), "unchanged", "rows_after")


# Reports kept in the warehouse, each with what it counts as cancelled flights.
REPORTS = {
    "cancellation_weather_summary": (marts.cancellation_weather_summary, "cancelled_flights"),
    "weather_cancellation_correlation": (weather_impact.weather_cancellation_correlation, "cancelled"),
    "wind_band_cancellation_rate": (marts.wind_band_cancellation_rate, "cancelled"),
    "cancellations_by_phenomenon": (marts.cancellations_by_phenomenon, "cancelled_flights"),
    "storm_day_cancellation_lift": (marts.storm_day_cancellation_lift, "storm_cancelled + other_cancelled"),
    "weather_coverage": (marts.weather_coverage, "cancelled"),
    "weather_adjusted_carrier_cancellations": (weather_impact.weather_adjusted_carrier_cancellations, "cancelled"),
    "weather_delay_summary": (marts.weather_delay_summary, None),
}


def write_reports(store: StoredWarehouse) -> DataFrame:
    """Replace every report table from the stored tables; return a control total of each."""
    totals = []
    for name, (report, cancelled) in REPORTS.items():
        store.wh.replace(f"report_{name}", report(store.wh.spark, store.model))
        rows = store.wh.read(f"report_{name}")
        nulls = sum((F.count(F.when(F.col(c).isNull(), 1)) for c in rows.columns), F.lit(0).cast("long"))
        total = F.coalesce(F.sum(F.expr(cancelled)), F.lit(0)) if cancelled else F.lit(None)
        totals.append(rows.agg(F.count(F.lit(1)).alias("row_count"), nulls.alias("null_values"), total.cast("long").alias("cancelled")).select(F.lit(name).alias("report_name"), "*"))
    out = totals[0]
    for total in totals[1:]:
        out = out.unionByName(total)
    return out


def refresh_reports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the report tables from a stored warehouse, without going back to landed data."""
    return write_reports(_filled(spark, data_dir, root))
