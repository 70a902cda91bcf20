"""Airport directory landing and the airport dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators.checks import ConstraintViolation, require_valid, width_violations
from ..operators.keys import first_per_key


def load_stamp(at: dt.datetime | None = None):
    """One landing/build time shared by every row of a load."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(at).cast("timestamp")


def land(directory: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Every directory row unchanged, stamped with one landing time."""
    cols = [F.col(f.name).cast(f.dataType) for f in schemas.AIRPORT_DIRECTORY.fields]
    return directory.select(*cols, load_stamp(at).alias("processed_dttm"))


# Tie-break columns after `name`, in directory order.
_TIE_COLUMNS = [
    "iata_code",
    "type",
    "elevation_ft",
    "iso_country",
    "iso_region",
    "region_name",
    "city_name",
    "city_code",
    "time_zone",
]


def dimension_rows(directory: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per ICAO code, renamed to the dimension's columns (unchecked).

    Blank codes (NULL or '') are dropped; a code of spaces stays. The kept
    row is the smallest `name` in code-point order, then the smallest other
    columns in directory order with NULLs last.
    """
    kept = directory.filter(F.col("icao_code").isNotNull() & (F.col("icao_code") != ""))
    order = [F.col("name").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _TIE_COLUMNS]
    kept = first_per_key(kept, ["icao_code"], order)
    return kept.select(
        F.col("icao_code").alias("airport_rk"),
        "icao_code",
        "iata_code",
        F.col("type").alias("airport_type_code"),
        F.col("name").alias("airport_nm"),
        F.col("elevation_ft").cast("double").alias("elevation_ft"),
        F.col("iso_country").alias("country_iso_code"),
        F.col("iso_region").alias("region_iso_code"),
        F.col("region_name").alias("region_nm"),
        F.col("city_name").alias("city_nm"),
        "city_code",
        "time_zone",
        load_stamp(at).alias("processed_dttm"),
    )


def dimension_width_violations(dimension: DataFrame) -> DataFrame:
    return width_violations(dimension, "airport_rk", schemas.AIRPORT_WIDTHS)


def checked_dimension(directory: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The dimension, after its width and key checks; raises before any write."""
    dim = dimension_rows(directory, at)
    bad = dimension_width_violations(dim).limit(1).collect()
    if bad:
        raise ConstraintViolation(f"airport dimension: value wider than declared: {bad[0].asDict()}")
    require_valid(dim, keys=["airport_rk"], what="airport dimension")
    return dim
