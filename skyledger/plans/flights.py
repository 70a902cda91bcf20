"""Flight loads: verdicts, staging history and the two facts.

A load is the set of landed rows sharing `processed_dttm`. Staging applies
accepted loads in stamp order as a keyed upsert; the facts take every staged
version of a flight. All of it is expressed as one declarative pass over the
landing history (latest version per key), which equals applying the loads
one by one, as the interval replay does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.flights import delay_reasons, to_int_half_even, total_delay
from ..functions.time import flight_wall_time, interval_end, interval_start, shift_zone
from ..operators.checks import fail_on
from ..operators.keys import first_per_key, latest_per_key, latest_wide_row
from ..operators.sizing import bounded_broadcast, maybe_broadcast

KEY = schemas.FLIGHT_KEY
LOAD = "processed_dttm"
REPORT_COLS = [f.name for f in schemas.FLIGHT_REPORT.fields]
ALL_COLS = REPORT_COLS + [LOAD]


def row_hash() -> Column:
    """A hash of all report columns, in which NULL takes part by its position."""
    return F.xxhash64(*[x for c in REPORT_COLS for x in (F.col(c), F.col(c).isNull())])


def distinct_load_rows(flights: DataFrame) -> DataFrame:
    """Load, key and hash of the rows of each load, with exact repeats collapsed (NULL equals NULL).

    Rows are compared within a load and key only, so a hash tells them apart
    and the other columns need not be shuffled. The aggregation is partial on
    the map side, so even a huge group of copies is reduced before it is
    shuffled.
    """
    return flights.select(LOAD, *KEY, row_hash().alias("row")).distinct()


def key_conflicts(flights: DataFrame) -> DataFrame:
    """Load and key pairs that carry two or more distinct rows, with that count."""
    return distinct_rows_per_key(flights).filter(F.col("distinct_rows") > 1)


def distinct_rows_per_key(flights: DataFrame) -> DataFrame:
    """How many distinct rows each load has for each key."""
    return distinct_load_rows(flights).groupBy(LOAD, *KEY).agg(F.count(F.lit(1)).alias("distinct_rows"))


def rejected_loads(flights: DataFrame) -> DataFrame:
    """Stamps of loads in which some key carries two or more distinct rows.

    Only the key and a hash of the row are shuffled, after a partial
    aggregation.
    """
    row = row_hash()
    per_key = flights.groupBy(LOAD, *KEY).agg(F.min(row).alias("_low"), F.max(row).alias("_high"))
    return per_key.filter("_low != _high").select(LOAD).distinct()


def accepted_rows(flights: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Rows of the loads that staging accepts.

    The rejected loads are worked out first: one row per load, checked to be
    few before they are broadcast. So no row is shuffled by its load, which a
    whole file shares.
    """
    rejected = rejected_loads(flights).checkpoint(eager=True) if rejected is None else rejected
    return flights.join(bounded_broadcast(rejected), LOAD, "left_anti")


def load_verdicts(flights: DataFrame) -> DataFrame:
    """One row per load: its stamp and whether staging accepts it."""
    loads = flights.select(LOAD).distinct()
    rejected = rejected_loads(flights).withColumn("_rejected", F.lit(True))
    return loads.join(rejected, LOAD, "left").select(
        LOAD, F.col("_rejected").isNull().alias("accepted")
    )


def interval_start_of(ts: str) -> Column:
    """Start of the five-minute load interval holding a landing stamp."""
    return interval_start(ts)


def cast_staged(df: DataFrame, stamp: Column, also: Sequence[str] = ()) -> DataFrame:
    """Thirteen measures to INT (half to even), text unchanged, stamp applied; columns in `also` follow."""
    cols = []
    for f in schemas.FLIGHT_REPORT.fields:
        if f.name in schemas.FLIGHT_MEASURES:
            cols.append(to_int_half_even(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols, stamp.alias(LOAD), *also)


def staged_versions(accepted: DataFrame) -> DataFrame:
    """Every version of a key the staging table ever held, from rows of accepted loads.

    One row per (key, interval end): the key's row from the latest load landed
    in that five-minute interval, cast to staging types and stamped with the
    interval end.
    """
    rows = accepted.select(*ALL_COLS).withColumn("_stage_end", interval_end(LOAD))
    per_interval = first_per_key(rows, KEY + ["_stage_end"], [F.col(LOAD).desc()])
    return cast_staged(per_interval, F.col("_stage_end"))


def stage(accepted: DataFrame) -> DataFrame:
    """The staging table after every accepted load: one row per key, after one exchange by key."""
    return cast_staged(latest_wide_row(accepted.select(*ALL_COLS), KEY, LOAD), interval_end(LOAD))


# -- facts ----------------------------------------------------------------------
def scheduled_departures(staged: DataFrame, dimension: DataFrame, small_dim: bool = False) -> DataFrame:
    """Staged flights with a known origin and the instant of their scheduled departure."""
    return _with_origin_zone(staged, dimension, small_dim).withColumn("departure", _departure("to_utc")).drop("_iata", "_zone")


def _with_origin_zone(staged: DataFrame, dimension: DataFrame, small_dim: bool) -> DataFrame:
    """Inner join to the dimension on origin IATA code (unknown origins drop)."""
    zones = dimension.select(F.col("iata_code").alias("_iata"), F.col("time_zone").alias("_zone"))
    zones = maybe_broadcast(zones.filter(F.col("_iata").isNotNull()), small_dim)
    return staged.join(zones, F.col("origin_code") == F.col("_iata"), "inner")


def _departure(direction: str) -> Column:
    wall = flight_wall_time("flight_dt", "scheduled_dep_tm")
    return shift_zone(wall, F.col("_zone"), direction)


def _fact_stamp() -> Column:
    return (F.col(LOAD) + F.expr("INTERVAL 5 MINUTES")).cast("timestamp_ntz")


def completed_rows(
    versions: DataFrame, dimension: DataFrame, direction: str = "to_utc", small_dim: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Fact rows of every staged version with flag 0 and a known origin; staged columns in `also` follow."""
    v = _with_origin_zone(versions.filter(F.col("cancelled_flg") == 0), dimension, small_dim)
    return v.select(
        "carrier_flight_num",
        _departure(direction).alias("flight_dttm_local"),
        F.col("origin_code").alias("origin_airport_dk"),
        F.col("dest_code").alias("dest_airport_dk"),
        "carrier_code",
        "tail_num",
        F.col("distance").cast("double").alias("distance_m"),
        total_delay(*schemas.DELAY_CAUSES).cast("int").alias("dep_delay_min"),
        delay_reasons().alias("delay_reasons_code"),
        _fact_stamp().alias(LOAD),
        *also,
    )


def cancelled_rows(
    versions: DataFrame, dimension: DataFrame, direction: str = "to_utc", small_dim: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Fact rows of every staged version with flag 1 and a known origin; staged columns in `also` follow."""
    v = _with_origin_zone(versions.filter(F.col("cancelled_flg") == 1), dimension, small_dim)
    return v.select(
        "carrier_flight_num",
        _departure(direction).alias("sched_dttm_local"),
        F.col("origin_code").alias("origin_airport_dk"),
        F.col("dest_code").alias("dest_airport_dk"),
        "carrier_code",
        "cancellation_code",
        _fact_stamp().alias(LOAD),
        *also,
    )


def fact(rows: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """Upsert every version in stamp order: the latest version per key.

    With `check`, the plan fails when a stamp's batch holds a key twice or a
    NULL key (the conditions under which the incremental upsert fails). Rows
    are hash-partitioned by key once; both windows and the check reuse it.
    """
    rows = rows.repartition(*keys)
    if check:
        per_batch = F.count(F.lit(1)).over(Window.partitionBy(*keys, LOAD))
        rows = rows.withColumn("_n", per_batch)
        worst = F.max("_n").over(Window.partitionBy(*keys))
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        rows = rows.withColumn("_worst", worst)
        rows = fail_on(rows, null_key, "fact batch: NULL key (unknown time zone?)")
        rows = fail_on(rows, F.col("_worst") > 1, "fact batch: duplicate key")
        rows = rows.drop("_n", "_worst")
    return latest_per_key(rows, keys, LOAD)


def completed_fact(versions, dimension, direction="to_utc", check=True, small_dim=False) -> DataFrame:
    rows = completed_rows(versions, dimension, direction, small_dim)
    return fact(rows, schemas.COMPLETED_KEY, check)


def cancelled_fact(versions, dimension, direction="to_utc", check=True, small_dim=False) -> DataFrame:
    rows = cancelled_rows(versions, dimension, direction, small_dim)
    return fact(rows, schemas.CANCELLED_KEY, check)


def flight_month(ts_col: str) -> Column:
    """Partition value of a fact row: the month of its departure instant."""
    return F.date_format(F.col(ts_col), "yyyy-MM").alias("flight_month")
