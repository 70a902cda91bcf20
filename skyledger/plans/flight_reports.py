"""Reports over the staged flights and the landed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.time import flight_date, flight_wall_time, wall_to_utc
from . import flights as fl
from .model import Model

KEY = schemas.FLIGHT_KEY


def _mean(c):
    return F.avg(c).cast("double")


def _count_if(cond):
    return F.count(F.when(cond, 1))


def airport_daily_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily scheduled, operated and cancelled departures and mean departure delay per origin."""
    s = Model(spark, data_dir).staged
    flag = F.col("cancelled_flg")
    return s.groupBy("origin_code", flight_date("flight_dt").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("scheduled"),
        _count_if(flag == 0).alias("operated"),
        _count_if(flag == 1).alias("cancelled"),
        _mean(F.when(flag == 0, F.col("dep_delay_min"))).alias("avg_dep_delay_min"),
    )


def carrier_on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time arrival share (< 15 minutes late) and mean arrival delay per carrier."""
    s = Model(spark, data_dir).staged
    s = s.filter((F.col("cancelled_flg") == 0) & F.col("arr_delay_min").isNotNull())
    return s.groupBy("carrier_code", "year", "month").agg(
        F.count(F.lit(1)).alias("operated"),
        _count_if(F.col("arr_delay_min") < 15).alias("on_time"),
        (_count_if(F.col("arr_delay_min") < 15) / F.count(F.lit(1))).alias("on_time_share"),
        _mean("arr_delay_min").alias("avg_arr_delay_min"),
    )


def delay_cause_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delay minutes by cause per origin airport."""
    s = Model(spark, data_dir).staged.filter(F.col("cancelled_flg") == 0)
    any_cause = F.lit(False)
    for c in schemas.DELAY_CAUSES:
        any_cause = any_cause | F.col(c).isNotNull()
    names = ["carrier_min", "weather_min", "nas_min", "security_min", "late_aircraft_min"]
    return s.groupBy("origin_code", "year", "month").agg(
        F.count(F.lit(1)).alias("operated"),
        _count_if(any_cause).alias("flights_with_causes"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n)
            for c, n in zip(schemas.DELAY_CAUSES, names)
        ],
    )


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, cancellation rate and mean arrival delay per directed route."""
    s = Model(spark, data_dir).staged
    flag = F.col("cancelled_flg")
    flights = _count_if(flag.isin(0, 1))
    cancelled = _count_if(flag == 1)
    return s.groupBy("origin_code", "dest_code").agg(
        flights.alias("flights"),
        cancelled.alias("cancelled"),
        F.when(flights > 0, cancelled / flights).alias("cancel_rate"),
        _mean(F.when(flag == 0, F.col("arr_delay_min"))).alias("avg_arr_delay_min"),
        _mean("distance").alias("avg_distance"),
    )


def top_delayed_routes(spark: SparkSession, data_dir: str, n: int = 20, min_flights: int = 100) -> DataFrame:
    """The n routes with the highest mean arrival delay among routes with enough operated flights."""
    s = Model(spark, data_dir).staged
    s = s.filter((F.col("cancelled_flg") == 0) & F.col("arr_delay_min").isNotNull())
    routes = s.groupBy("origin_code", "dest_code").agg(
        F.count(F.lit(1)).alias("operated"), _mean("arr_delay_min").alias("avg_arr_delay_min")
    )
    routes = routes.filter(F.col("operated") >= min_flights)
    order = [F.col("avg_arr_delay_min").desc(), F.col("origin_code"), F.col("dest_code")]
    top = routes.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "origin_code", "dest_code", "operated", "avg_arr_delay_min",
    )


def top_cancellation_days(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n airport-days with the most cancelled departures."""
    s = Model(spark, data_dir).staged.filter(F.col("cancelled_flg") == 1)
    days = s.groupBy("origin_code", flight_date("flight_dt").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("cancelled"),
        _count_if(F.col("cancellation_code") == "B").alias("weather_cancelled"),
    )
    order = [F.col("cancelled").desc(), F.col("origin_code"), F.col("flight_date")]
    top = days.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "origin_code", "flight_date", "cancelled", "weather_cancelled",
    )


def _operated_with_tail(s: DataFrame) -> DataFrame:
    return s.filter(
        (F.col("cancelled_flg") == 0) & F.col("tail_num").isNotNull() & (F.col("tail_num") != "")
    )


def tail_daily_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and day: operated legs, first and last departures, airports visited."""
    s = _operated_with_tail(Model(spark, data_dir).staged)
    # Each leg is unfolded into its two airports so that one aggregation
    # counts distinct airports; every leg contributes exactly two rows.
    s = s.select(
        "tail_num", flight_date("flight_dt").alias("flight_date"), "scheduled_dep_tm",
        "carrier_flight_num", "origin_code",
        F.explode(F.array("origin_code", "dest_code")).alias("_airport"),
    )
    first = F.min(F.struct("scheduled_dep_tm", "carrier_flight_num", "origin_code"))
    return s.groupBy("tail_num", "flight_date").agg(
        (F.count(F.lit(1)) / 2).cast("long").alias("legs"),
        F.min("scheduled_dep_tm").alias("first_dep_tm"),
        F.max("scheduled_dep_tm").alias("last_dep_tm"),
        first.getField("origin_code").alias("first_origin"),
        F.count_distinct("_airport").alias("airports"),
    )


def late_aircraft_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operated leg with the aircraft's previous leg that day and the delay it carried in."""
    s = _operated_with_tail(Model(spark, data_dir).staged)
    w = Window.partitionBy("tail_num", "flight_dt").orderBy(
        "scheduled_dep_tm", "carrier_code", "carrier_flight_num"
    )
    return s.select(
        *KEY,
        "tail_num",
        F.row_number().over(w).cast("int").alias("leg_no"),
        F.lag("carrier_flight_num").over(w).alias("prev_carrier_flight_num"),
        F.lag("arr_delay_min").over(w).alias("prev_arr_delay_min"),
        "dep_delay_min",
        "late_aircraft_delay_min",
    )


def departure_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departures and cancellations per origin and scheduled local hour."""
    s = Model(spark, data_dir).staged
    hour = F.substring("scheduled_dep_tm", 1, 2).cast("int")
    banks = s.groupBy("origin_code", hour.alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("scheduled"),
        _count_if(F.col("cancelled_flg") == 1).alias("cancelled"),
    )
    total = F.sum("scheduled").over(Window.partitionBy("origin_code"))
    return banks.withColumn("share_of_airport", F.col("scheduled") / total)


def monthly_cancellation_rate_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flights, cancellations by reason and cancellation rate per origin."""
    s = Model(spark, data_dir).staged.filter(F.col("cancelled_flg").isin(0, 1))
    cx = F.col("cancelled_flg") == 1
    code = F.col("cancellation_code")
    return s.groupBy("year", "month", "origin_code").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(cx).alias("cancelled"),
        _count_if(cx & (code == "A")).alias("carrier_cancelled"),
        _count_if(cx & (code == "B")).alias("weather_cancelled"),
        _count_if(cx & (code == "C")).alias("technical_cancelled"),
        _count_if(cx & (code == "D")).alias("other_cancelled"),
        (_count_if(cx) / F.count(F.lit(1))).alias("cancel_rate"),
    )


def unknown_origin_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin codes of staged flights that match no airport of the dimension."""
    m = Model(spark, data_dir)
    known = m.dimension.select(F.col("iata_code").alias("origin_code")).filter(F.col("origin_code").isNotNull())
    s = m.staged.join(known, "origin_code", "left_anti")
    d = flight_date("flight_dt")
    return s.groupBy("origin_code").agg(
        F.count(F.lit(1)).alias("staged_flights"),
        _count_if(F.col("cancelled_flg") == 1).alias("cancelled"),
        F.min(d).alias("first_flight_date"),
        F.max(d).alias("last_flight_date"),
    )


def local_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged flights scheduled at a local time that daylight saving skipped at the origin."""
    m = Model(spark, data_dir)
    zones = m.dimension.select(F.col("iata_code").alias("origin_code"), "time_zone")
    s = m.staged.join(zones.filter(F.col("origin_code").isNotNull()), "origin_code", "inner")
    wall = flight_wall_time("flight_dt", "scheduled_dep_tm")
    utc = wall_to_utc(wall, F.col("time_zone"))
    back = F.from_utc_timestamp(utc, F.col("time_zone"))
    out = s.select(*KEY, "origin_code", "time_zone", wall.alias("_wall"), utc.alias("utc_time"), back.alias("_back"))
    out = out.filter(F.col("_wall") != F.col("_back"))
    return out.select(
        *KEY, "origin_code", "time_zone",
        F.col("_wall").cast("timestamp_ntz").alias("wall_time"), "utc_time",
    )


# -- load-level reports ------------------------------------------------------------
def flight_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging keys carrying differing rows inside one load (what rejects a load)."""
    fr = Model(spark, data_dir).flight_records
    return fl.key_conflicts(fr).select("processed_dttm", *KEY, "distinct_rows")


def duplicate_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: rows, distinct rows, exact repeats and conflicting keys."""
    fr = Model(spark, data_dir).flight_records
    by_load_keys = fl.distinct_rows_per_key(fr).groupBy("processed_dttm").agg(
        F.sum("distinct_rows").alias("distinct_rows"), _count_if(F.col("distinct_rows") > 1).alias("conflicting_keys")
    )
    rows = fr.groupBy("processed_dttm").agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(by_load_keys, "processed_dttm", "left")
    return out.select(
        "processed_dttm", "rows", F.col("distinct_rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("conflicting_keys").cast("long"),
    )


def flight_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: landed rows against the keys staging and the two facts took from it."""
    m = Model(spark, data_dir)
    fr = m.flight_records
    verdicts = fl.load_verdicts(fr)
    known = m.dimension.select(F.col("iata_code").alias("_iata")).filter(F.col("_iata").isNotNull()).distinct()
    keys = fl.accepted_rows(fr).select("processed_dttm", *KEY, "cancelled_flg", "origin_code").dropDuplicates(
        ["processed_dttm", *KEY]
    )
    keys = keys.join(known, F.col("origin_code") == F.col("_iata"), "left")
    flag, match = F.col("cancelled_flg"), F.col("_iata").isNotNull()
    per_load = keys.groupBy("processed_dttm").agg(
        F.count(F.lit(1)).alias("staged_keys"),
        _count_if((flag == 0) & match).alias("to_completed"),
        _count_if((flag == 1) & match).alias("to_cancelled"),
        _count_if(flag.isin(0, 1) & ~match).alias("unknown_origin"),
        _count_if(flag.isNull() | ~flag.isin(0, 1)).alias("other_flag"),
    )
    rows = fr.groupBy("processed_dttm").agg(F.count(F.lit(1)).alias("landed_rows"))
    out = rows.join(verdicts, "processed_dttm").join(per_load, "processed_dttm", "left")
    z = F.lit(0).cast("long")
    return out.select(
        "processed_dttm", "landed_rows", "accepted",
        *[F.coalesce(F.col(c), z).alias(c) for c in ["staged_keys", "to_completed", "to_cancelled", "unknown_origin", "other_flag"]],
    )


def flight_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights carried by two or more accepted loads, with status and value changes."""
    fr = Model(spark, data_dir).flight_records
    accepted = fl.accepted_rows(fr)
    # Of the other columns only a hash is needed: it tells whether a flight's versions differ.
    rows = accepted.select("processed_dttm", *KEY, "cancelled_flg", fl.row_hash().alias("_row"))
    per_load = rows.dropDuplicates([*KEY, "processed_dttm"])
    first = F.min_by("cancelled_flg", "processed_dttm")
    last = F.max_by("cancelled_flg", "processed_dttm")
    agg = per_load.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("processed_dttm").alias("first_landed"),
        F.max("processed_dttm").alias("last_landed"),
        first.alias("first_cancelled_flg"),
        last.alias("last_cancelled_flg"),
        (F.min("_row") != F.max("_row")).alias("values_changed"),
    )
    return agg.filter(F.col("loads") >= 2)


def completed_then_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights present in both facts, with which status was loaded later."""
    m = Model(spark, data_dir)
    c = m.completed.select(
        "carrier_flight_num", "origin_airport_dk", "carrier_code", "flight_dttm_local",
        F.col("processed_dttm").alias("completed_processed_dttm"),
    )
    x = m.cancelled.select(
        "carrier_flight_num", "origin_airport_dk", "carrier_code",
        F.col("sched_dttm_local").alias("flight_dttm_local"), "cancellation_code",
        F.col("processed_dttm").alias("cancelled_processed_dttm"),
    )
    j = c.join(x, ["carrier_flight_num", "origin_airport_dk", "carrier_code", "flight_dttm_local"])
    cs, xs = F.col("completed_processed_dttm"), F.col("cancelled_processed_dttm")
    later = F.when(xs > cs, "cancelled").when(xs < cs, "completed").otherwise("same")
    return j.select(
        "carrier_flight_num", "origin_airport_dk", "carrier_code", "flight_dttm_local",
        "cancellation_code", "completed_processed_dttm", "cancelled_processed_dttm",
        later.alias("later_status"),
    )
