"""Typed readers of the three raw inputs as they are delivered in Parquet form.

Column pruning and predicate pushdown reach the Parquet scan because every
reader is a plain `spark.read.parquet(...).select(...)` with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas
from ..session import configure, input_path


def _declared(spark: SparkSession, data_dir: str, table: str, schema: T.StructType) -> DataFrame:
    return configure(spark).read.schema(schema).parquet(input_path(data_dir, table))


def airport_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory rows with the eleven declared columns."""
    return _declared(spark, data_dir, "airport_directory", schemas.AIRPORT_DIRECTORY)


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed report rows: thirty report columns plus the landing stamp."""
    return _declared(spark, data_dir, "flight_records", schemas.LANDED_FLIGHTS)


def weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of every delivered station file."""
    return _declared(spark, data_dir, "weather_lines", schemas.WEATHER_LINES)
