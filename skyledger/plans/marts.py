"""Marts relating cancellations and delays to the weather at the origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import has_text, normalise_phenomenon
from .model import Model, model_of


def _mean(c):
    return F.avg(c).cast("double")


def summarise_cancellations(cww: DataFrame) -> DataFrame:
    return cww.groupBy("origin_airport_dk", "cancellation_code").agg(
        F.count(F.lit(1)).alias("cancelled_flights"),
        F.count("weather_valid_from").alias("with_weather"),
        _mean("w_speed").alias("avg_w_speed"),
        F.max("max_gws").alias("max_gust"),
        _mean("t_deg").alias("avg_t_deg"),
        F.count(F.when(has_text("w_phenomena"), 1)).alias("with_phenomena"),
    )


def cancellation_weather_summary(spark: SparkSession, source: str | Model) -> DataFrame:
    """How many flights were cancelled at each airport, for which reason, in what weather."""
    return summarise_cancellations(model_of(spark, source).cancelled_with_weather)


def completed_with_departure_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed flight with the weather valid at its origin at departure."""
    return Model(spark, data_dir).completed_with_weather


def weather_delay_summary(spark: SparkSession, source: str | Model) -> DataFrame:
    """Per origin: completed flights with a weather delay reason, and their delay."""
    c = model_of(spark, source).completed
    wx = F.col("delay_reasons_code").contains("Weather")
    return c.groupBy("origin_airport_dk").agg(
        F.count(F.lit(1)).alias("all_flights"),
        F.count(F.when(wx, 1)).alias("weather_delayed"),
        F.coalesce(F.sum(F.when(wx, F.col("dep_delay_min"))), F.lit(0)).cast("long").alias("weather_delay_min"),
        _mean(F.when(wx, F.col("dep_delay_min"))).alias("avg_weather_delay_min"),
        (F.count(F.when(wx, 1)) / F.count(F.lit(1))).alias("weather_share"),
    )


def wind_band_cancellation_rate(spark: SparkSession, source: str | Model) -> DataFrame:
    """Cancellation rate of departures by 5 m/s wind band at the origin."""
    d = model_of(spark, source).departures
    band = (F.floor(F.col("w_speed") / 5) * 5).cast("double")
    return d.groupBy(band.alias("wind_band")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.sum("cancelled").cast("long").alias("cancelled"),
        (F.sum("cancelled") / F.count(F.lit(1))).alias("cancel_rate"),
    )


def cancellations_by_phenomenon(spark: SparkSession, source: str | Model) -> DataFrame:
    """Cancellations by normalised weather phenomenon at the origin at departure."""
    cww = model_of(spark, source).cancelled_with_weather
    p = normalise_phenomenon("w_phenomena")
    phen = F.when(p.isNull() | (p == ""), F.lit("none")).otherwise(p)
    return cww.groupBy(phen.alias("phenomenon"), "cancellation_code").agg(
        F.count(F.lit(1)).alias("cancelled_flights")
    )


def freezing_weather_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay of completed flights that left in snow or freezing weather."""
    m = Model(spark, data_dir)
    # The lookup carries every column it is given.
    c = m.with_weather(m.completed.select("origin_airport_dk", "flight_dttm_local", "dep_delay_min"), "flight_dttm_local", ["w_phenomena"])
    low = F.lower(F.col("w_phenomena"))
    wintry = F.coalesce(low.contains("snow") | low.contains("freezing"), F.lit(False))
    return c.groupBy("origin_airport_dk").agg(
        F.count(F.when(wintry, 1)).alias("wintry_flights"),
        F.count(F.when(~wintry, 1)).alias("other_flights"),
        _mean(F.when(wintry, F.col("dep_delay_min"))).alias("avg_wintry_delay"),
        _mean(F.when(~wintry, F.col("dep_delay_min"))).alias("avg_other_delay"),
    )


def storm_day_cancellation_lift(spark: SparkSession, source: str | Model, gust: float = 15.0) -> DataFrame:
    """Per airport, cancellation rates on storm days (gust >= 15 m/s) against other days."""
    m = model_of(spark, source)
    storms = (
        m.weather_history.filter(F.col("max_gws") >= gust)
        .select(F.col("airport_rk").alias("origin_airport_dk"), F.to_date("valid_from_dttm").alias("day"))
        .distinct()
    )
    ops = m.completed.select("origin_airport_dk", F.to_date("flight_dttm_local").alias("day"), F.lit(0).alias("c"))
    cx = m.cancelled.select("origin_airport_dk", F.to_date("sched_dttm_local").alias("day"), F.lit(1).alias("c"))
    # Pre-aggregate departures per airport-day before matching storm days.
    daily = ops.unionByName(cx).groupBy("origin_airport_dk", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("c").alias("k")
    )
    flagged = daily.join(storms.withColumn("storm", F.lit(True)), ["origin_airport_dk", "day"], "left")
    s = F.col("storm").isNotNull()
    n_storm_days = storms.groupBy("origin_airport_dk").agg(F.count(F.lit(1)).alias("storm_days"))
    agg = flagged.groupBy("origin_airport_dk").agg(
        F.coalesce(F.sum(F.when(s, F.col("n"))), F.lit(0)).cast("long").alias("storm_departures"),
        F.coalesce(F.sum(F.when(s, F.col("k"))), F.lit(0)).cast("long").alias("storm_cancelled"),
        F.coalesce(F.sum(F.when(~s, F.col("n"))), F.lit(0)).cast("long").alias("other_departures"),
        F.coalesce(F.sum(F.when(~s, F.col("k"))), F.lit(0)).cast("long").alias("other_cancelled"),
    )
    out = agg.join(n_storm_days, "origin_airport_dk", "left").withColumn(
        "storm_days", F.coalesce(F.col("storm_days"), F.lit(0)).cast("long")
    )
    def rate(k, n):
        return F.when(F.col(n) > 0, F.col(k) / F.col(n))

    return out.select(
        "origin_airport_dk", "storm_days", "storm_departures", "storm_cancelled",
        "other_departures", "other_cancelled",
        rate("storm_cancelled", "storm_departures").alias("storm_rate"),
        rate("other_cancelled", "other_departures").alias("other_rate"),
    )


def weather_coverage(spark: SparkSession, source: str | Model) -> DataFrame:
    """Per airport, how much of its traffic and cancellations match a weather observation."""
    m = model_of(spark, source)
    matched, cut = F.col("weather_valid_from").isNotNull(), F.col("cancelled") == 1
    agg = m.departures.groupBy("origin_airport_dk").agg(
        F.count(F.when(~cut, 1)).alias("completed"),
        F.count(F.when(~cut & matched, 1)).alias("completed_matched"),
        F.count(F.when(cut, 1)).alias("cancelled"),
        F.count(F.when(cut & matched, 1)).alias("cancelled_matched"),
    )
    stations = m.weather_history.select(F.col("airport_rk").alias("origin_airport_dk")).distinct()
    stations = stations.withColumn("has_station", F.lit(True))
    out = agg.join(stations, "origin_airport_dk", "left")
    return out.withColumn("has_station", F.coalesce(F.col("has_station"), F.lit(False)))
