"""Wall-clock parsing, zone shifts and load-interval arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound of an open validity interval.
OPEN_END = "5999-01-01 00:00:00"

# Length of one load interval in seconds (five minutes).
INTERVAL_SECONDS = 300


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_wall_time(flight_dt, hhmm) -> Column:
    """Scheduled wall time from an M/D/YYYY date (padding optional) and HHMM.

    The result is a timestamp whose UTC rendering is the wall clock. Under
    ANSI mode a malformed date or time (or hour 24) fails the job.
    """
    return F.to_timestamp(F.concat(_c(flight_dt), F.lit(" "), _c(hhmm)), "M/d/yyyy HHmm")


def wall_to_utc(wall, zone) -> Column:
    """Read a wall time in `zone` and return the instant.

    A wall time skipped by daylight saving is read with the offset in force
    before the change (02:30 on a spring-forward night equals 03:30).
    """
    return F.to_utc_timestamp(_c(wall), _c(zone))


def utc_to_wall(ts, zone) -> Column:
    """Wall clock of an instant in `zone`, stored as if it were UTC.

    Applied to a wall time it moves the value the opposite way from
    `wall_to_utc`; kept for parity reports that need timestamps shifted in
    this reversed direction.
    """
    return F.from_utc_timestamp(_c(ts), _c(zone))


def shift_zone(ts, zone, direction: str = "to_utc") -> Column:
    if direction == "to_utc":
        return wall_to_utc(ts, zone)
    if direction == "as_written":
        return utc_to_wall(ts, zone)
    raise ValueError(f"unknown direction {direction!r}")


def interval_start(ts, seconds: int = INTERVAL_SECONDS) -> Column:
    """Start of the half-open [start, start + seconds) interval holding ts."""
    micros = F.unix_micros(_c(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("long") * F.lit(step))


def interval_end(ts, seconds: int = INTERVAL_SECONDS) -> Column:
    """End of the half-open interval holding ts: 03:00:00 gives 03:05:00."""
    return interval_start(ts, seconds) + F.expr(f"INTERVAL {seconds} SECONDS")


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp")


def in_interval(ts, start, end) -> Column:
    """Half-open increment filter start <= ts < end (never BETWEEN)."""
    return (_c(ts) >= F.lit(start).cast("timestamp")) & (_c(ts) < F.lit(end).cast("timestamp"))


def flight_date(flight_dt) -> Column:
    """DATE from an M/D/YYYY flight date."""
    return F.to_date(_c(flight_dt), "M/d/yyyy")
