"""Weather deliveries: landing, staging and per-airport validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.time import shift_zone
from ..operators.checks import ConstraintViolation, fail_on, require_valid
from ..operators.intervals import validity_intervals
from ..operators.keys import latest_per_key
from ..operators.sizing import bounded_broadcast, maybe_broadcast
from ..sources import station_files as sf
from .airports import load_stamp

DELIVERY = ["file_name", "delivered_at"]


def requested_lines(lines: DataFrame, stations: Sequence[str] | None) -> DataFrame:
    if stations is None:
        return lines
    return lines.filter(sf.station_of("file_name").isin(list(stations)))


def land(lines: DataFrame, stations: Sequence[str] | None = None, at=None) -> DataFrame:
    """Landing rows of the latest delivery of each requested station file.

    Raises ConstraintViolation, before anything can be written, when any data
    line is malformed or repeats a station time.
    """
    latest = sf.latest_deliveries(requested_lines(lines, stations))
    bad = sf.line_problems(latest).limit(1).collect()
    if bad:
        raise ConstraintViolation(f"weather load: malformed line {bad[0].asDict()}")
    obs = sf.observations(latest)
    out = obs.select(
        "icao_code", "local_time", "temperature", "w_speed", "max_gws", "w_phenomena",
        load_stamp(at).alias("processed_dttm"),
    )
    require_valid(out, keys=schemas.WEATHER_KEY, what="weather load")
    return out


def bad_deliveries(lines: DataFrame) -> DataFrame:
    """Deliveries that hold a line which can't be loaded or repeats a station time.

    Lines are counted by delivery and time, which combines before the shuffle,
    so no task gets all lines of a file.
    """
    per_time = sf.parse_lines(lines).groupBy(*DELIVERY, "local_time").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.col("problem").isNotNull()).alias("_bad")
    )
    return per_time.filter("_bad OR (local_time IS NOT NULL AND _copies > 1)").select(*DELIVERY).distinct()


def accepted_observations(lines: DataFrame, bad: DataFrame | None = None) -> DataFrame:
    """Observations of every delivery that would load; a delivery with any bad line is left out.

    The bad deliveries are worked out first: one row per file and delivery,
    checked to be few before they are broadcast. So the observations
    themselves are not shuffled here.
    """
    bad = bad_deliveries(lines).checkpoint(eager=True) if bad is None else bad
    return sf.observations(lines).join(bounded_broadcast(bad), DELIVERY, "left_anti")


def stage(lines: DataFrame, at=None) -> DataFrame:
    """Keyed staging: per (icao_code, local_time) the values of its latest delivery, and which that is."""
    return latest(accepted_observations(lines), at)


def latest(observations: DataFrame, at=None) -> DataFrame:
    """The newest values of each station time, as staged."""
    return latest_per_key(observations, schemas.WEATHER_KEY, "delivered_at").select(
        "icao_code", "local_time", "temperature", "w_speed", "max_gws", "w_phenomena",
        load_stamp(at).alias("processed_dttm"), "delivered_at",
    )


def _station_zones(dimension: DataFrame, small_dim: bool) -> DataFrame:
    z = dimension.select(
        F.col("icao_code").alias("_icao"),
        F.col("iata_code").alias("airport_rk"),
        F.col("time_zone").alias("_zone"),
    )
    return maybe_broadcast(z, small_dim)


def history_rows(
    staged: DataFrame, dimension: DataFrame, direction: str = "to_utc", small_dim: bool = False
) -> DataFrame:
    """Observations of known stations as airport rows with a UTC `valid_from_dttm`."""
    j = staged.join(_station_zones(dimension, small_dim), F.col("icao_code") == F.col("_icao"), "inner")
    return j.select(
        "airport_rk",
        "w_speed",
        F.coalesce(F.col("max_gws"), F.lit(0.0)).alias("max_gws"),
        F.col("temperature").alias("t_deg"),
        "w_phenomena",
        shift_zone(F.col("local_time"), F.col("_zone"), direction).alias("valid_from_dttm"),
        *[c for c in staged.columns if c in ("delivered_at", "file_name")],
    )


def history(
    staged: DataFrame, dimension: DataFrame, direction: str = "to_utc", at=None, small_dim: bool = False
) -> DataFrame:
    """Validity intervals per airport: each observation holds until the next."""
    rows = history_rows(staged, dimension, direction, small_dim)
    out = validity_intervals(rows, "airport_rk", "valid_from_dttm", "valid_to_dttm")
    # Two station times can be one instant, where a clock is put forward.
    same = F.col("valid_from_dttm") == F.col("valid_to_dttm")
    out = fail_on(out, F.coalesce(same, F.lit(False)), "weather history: two observations of an airport at one instant")
    return out.select(
        "airport_rk", "w_speed", "max_gws", "t_deg", "w_phenomena", "valid_from_dttm",
        "valid_to_dttm", load_stamp(at).alias("processed_dttm"),
    )


def history_batch_scope(lines: DataFrame, dimension: DataFrame, at=None, small_dim: bool = False) -> DataFrame:
    """History where each delivery's intervals are computed within that delivery
    only, and later deliveries replace earlier rows of the same key."""
    obs = accepted_observations(lines)
    rows = history_rows(obs, dimension, small_dim=small_dim)
    rows = validity_intervals(rows, ["airport_rk", "file_name", "delivered_at"], "valid_from_dttm")
    final = latest_per_key(rows, schemas.WEATHER_HISTORY_KEY, "delivered_at")
    return final.select(
        "airport_rk", "w_speed", "max_gws", "t_deg", "w_phenomena", "valid_from_dttm",
        "valid_to_dttm", load_stamp(at).alias("processed_dttm"),
    )
