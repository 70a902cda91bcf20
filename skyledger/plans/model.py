"""The warehouse model of one input folder, derived lazily.

Each attribute is a DataFrame plan over the raw inputs; nothing is computed
until an action runs, and a query only pays for the layers it touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..functions.flights import cancellation_reason
from ..operators.asof import asof_lookup
from ..operators.sizing import fits_broadcast, maybe_broadcast
from ..session import checkpoint_root, configure
from ..sources import inputs
from . import airports, flights, weather

from pyspark.sql import functions as F

WEATHER_COLS = ["w_speed", "max_gws", "t_deg", "w_phenomena"]


class Model:
    def __init__(self, spark: SparkSession, data_dir: str, direction: str = "to_utc", check: bool = True):
        self.spark = configure(spark)
        checkpoint_root(spark)
        self.data_dir = data_dir
        self.direction = direction
        self.check = check

    # raw inputs
    @cached_property
    def flight_records(self) -> DataFrame:
        return inputs.flight_records(self.spark, self.data_dir)

    @cached_property
    def directory(self) -> DataFrame:
        return inputs.airport_directory(self.spark, self.data_dir)

    @cached_property
    def weather_lines(self) -> DataFrame:
        return inputs.weather_lines(self.spark, self.data_dir)

    # dimension
    @cached_property
    def dimension(self) -> DataFrame:
        return airports.dimension_rows(self.directory)

    @cached_property
    def small_dim(self) -> bool:
        """Whether the dimension is proven small enough to broadcast (checked once)."""
        return fits_broadcast(self.dimension)

    # flights
    @cached_property
    def accepted(self) -> DataFrame:
        return flights.accepted_rows(self.flight_records)

    @cached_property
    def versions(self) -> DataFrame:
        return flights.staged_versions(self.accepted)

    @cached_property
    def staged(self) -> DataFrame:
        return flights.stage(self.accepted)

    @cached_property
    def completed(self) -> DataFrame:
        return flights.completed_fact(
            self.versions, self.dimension, self.direction, self.check, self.small_dim
        )

    @cached_property
    def cancelled(self) -> DataFrame:
        return flights.cancelled_fact(
            self.versions, self.dimension, self.direction, self.check, self.small_dim
        )

    # weather
    @cached_property
    def weather_staged(self) -> DataFrame:
        return weather.stage(self.weather_lines)

    @cached_property
    def weather_history(self) -> DataFrame:
        return weather.history(
            self.weather_staged, self.dimension, self.direction, small_dim=self.small_dim
        )

    # marts
    def cancelled_base(self, only=None) -> DataFrame:
        dim = self.dimension.select(
            F.col("iata_code").alias("_iata"),
            F.col("airport_nm").alias("origin_airport_nm"),
            F.col("city_nm").alias("origin_city_nm"),
            F.col("region_iso_code").alias("origin_region_iso_code"),
            F.col("time_zone").alias("origin_time_zone"),
        )
        c = self.cancelled
        if only is not None:
            c = c.filter(F.col("origin_airport_dk").isin(list(only)))
        j = c.join(maybe_broadcast(dim, self.small_dim), F.col("origin_airport_dk") == F.col("_iata"), "inner")
        return j.select(
            "carrier_flight_num", "sched_dttm_local", "origin_airport_dk", "dest_airport_dk",
            "carrier_code", "cancellation_code",
            cancellation_reason("cancellation_code").alias("reason"),
            "origin_airport_nm", "origin_city_nm", "origin_region_iso_code", "origin_time_zone",
        )

    def weather_mart(self, base: DataFrame) -> DataFrame:
        """Rows of the base mart with the weather at departure."""
        return self.with_weather(base, "sched_dttm_local").select(
            "carrier_flight_num", "sched_dttm_local", "origin_airport_dk", "dest_airport_dk",
            "carrier_code", "cancellation_code", "reason", "origin_airport_nm",
            *WEATHER_COLS, "weather_valid_from",
        )

    def with_weather(self, df: DataFrame, time_col: str, cols: Sequence[str] = WEATHER_COLS) -> DataFrame:
        """Attach the weather interval valid at each row's departure."""
        out = asof_lookup(
            df, self.weather_history,
            left_key="origin_airport_dk", left_time=time_col,
            right_key="airport_rk", right_time="valid_from_dttm",
            right_cols=[*cols, "valid_from_dttm"], right_end="valid_to_dttm",
        )
        return out.withColumnRenamed("valid_from_dttm", "weather_valid_from")

    @cached_property
    def departures(self) -> DataFrame:
        """Operated and cancelled departures with the weather at the origin, matched in one lookup."""
        shared = ["carrier_flight_num", "origin_airport_dk", "carrier_code"]
        none = F.lit(None).cast("string")
        flown = self.completed.select(*shared, F.col("flight_dttm_local").alias("departure"), none.alias("cancellation_code"), F.lit(0).alias("cancelled"))
        cut = self.cancelled.select(*shared, F.col("sched_dttm_local").alias("departure"), "cancellation_code", F.lit(1).alias("cancelled"))
        return self.with_weather(flown.unionByName(cut), "departure")

    @cached_property
    def cancelled_with_weather(self) -> DataFrame:
        return self.weather_mart(self.cancelled_base())

    @cached_property
    def completed_with_weather(self) -> DataFrame:
        c = self.completed.select(
            "carrier_flight_num", "flight_dttm_local", "origin_airport_dk", "carrier_code",
            "dep_delay_min", "delay_reasons_code",
        )
        return self.with_weather(c, "flight_dttm_local")


def model_of(spark: SparkSession, source: str | Model) -> Model:
    """The model that a report reads: that of a folder of raw inputs, or one given as it is."""
    return source if isinstance(source, Model) else Model(spark, source)
