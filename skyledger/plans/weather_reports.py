"""Reports over station files, weather staging and the weather history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import has_text, normalise_phenomenon
from ..functions.time import OPEN_END
from ..operators.asof import asof_lookup
from ..sources import station_files as sf
from . import weather
from .model import WEATHER_COLS, Model


def _mean(c):
    return F.avg(c).cast("double")


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per station on the station's own calendar."""
    s = Model(spark, data_dir).weather_staged
    return s.groupBy("icao_code", F.to_date("local_time").alias("local_date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        _mean("temperature").alias("avg_temp"),
        F.max("w_speed").alias("max_wind"),
        F.max("max_gws").alias("max_gust"),
        F.count(F.when(has_text("w_phenomena"), 1)).alias("phenomena_obs"),
    )


def phenomena_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of normalised weather phenomena per station."""
    s = Model(spark, data_dir).weather_staged
    p = normalise_phenomenon("w_phenomena")
    s = s.withColumn("phenomenon", p).filter(F.col("phenomenon").isNotNull() & (F.col("phenomenon") != ""))
    return s.groupBy(
        "icao_code", F.year("local_time").alias("year"), F.month("local_time").alias("month"), "phenomenon"
    ).agg(F.count(F.lit(1)).alias("observations"))


def weather_observation_gaps(spark: SparkSession, data_dir: str, gap_hours: float = 24.0) -> DataFrame:
    """Closed intervals longer than gap_hours: an airport without observations for long."""
    h = Model(spark, data_dir).weather_history
    closed = h.filter(F.col("valid_to_dttm") != F.lit(OPEN_END).cast("timestamp"))
    hours = (F.unix_micros("valid_to_dttm") - F.unix_micros("valid_from_dttm")) / F.lit(3_600_000_000.0)
    return closed.select(
        "airport_rk", "valid_from_dttm", "valid_to_dttm", hours.alias("gap_hours_found")
    ).filter(F.col("gap_hours_found") > F.lit(float(gap_hours)))


def wind_episodes(spark: SparkSession, data_dir: str, wind: float = 10.0, gust: float = 15.0) -> DataFrame:
    """Maximal runs of consecutive windy observations per airport."""
    h = Model(spark, data_dir).weather_history
    windy = F.coalesce((F.col("w_speed") >= wind) | (F.col("max_gws") >= gust), F.lit(False))
    h = h.withColumn("_windy", windy).checkpoint(eager=True)
    calm = h.filter("NOT _windy").select("airport_rk", F.col("valid_to_dttm").alias("valid_from_dttm"), F.lit(True).alias("_after_calm"))
    first = h.groupBy("airport_rk").agg(F.min("valid_from_dttm").alias("valid_from_dttm")).withColumn("_after_calm", F.lit(True))
    # A run starts at a windy observation that follows a calm one, or none; each
    # windy observation belongs to the latest start, looked up by time.
    runs = h.filter("_windy")
    starts = runs.join(calm.unionByName(first), ["airport_rk", "valid_from_dttm"], "left_semi")
    starts = starts.select("airport_rk", F.col("valid_from_dttm").alias("episode_start"))
    runs = asof_lookup(
        runs, starts, left_key="airport_rk", left_time="valid_from_dttm", right_key="airport_rk",
        right_time="episode_start", right_cols=["episode_start"],
    )
    return runs.groupBy("airport_rk", "episode_start").agg(
        F.max("valid_to_dttm").alias("episode_end"),
        F.count(F.lit(1)).alias("observations"),
        F.max("w_speed").alias("peak_wind"),
        F.max("max_gws").alias("peak_gust"),
    )


def temperature_jumps(spark: SparkSession, data_dir: str, hours: int = 3, degrees: float = 10.0) -> DataFrame:
    """Temperature jumps of at least `degrees` between consecutive observations within `hours`."""
    h = Model(spark, data_dir).weather_history
    # An observation holds until the next one, so the two meet at that time.
    before = h.select(
        "airport_rk", F.col("valid_to_dttm").alias("_met"),
        F.col("valid_from_dttm").alias("prev_valid_from_dttm"), F.col("t_deg").alias("prev_t_deg"),
    )
    h = h.select("airport_rk", "valid_from_dttm", "t_deg", F.col("valid_from_dttm").alias("_met")).join(before, ["airport_rk", "_met"])
    close = F.col("valid_from_dttm") - F.col("prev_valid_from_dttm") <= F.expr(f"INTERVAL {int(hours)} HOURS")
    out = h.filter(
        F.col("t_deg").isNotNull() & F.col("prev_t_deg").isNotNull() & close
        & (F.abs(F.col("t_deg") - F.col("prev_t_deg")) >= degrees)
    )
    return out.select(
        "airport_rk", "valid_from_dttm", "prev_valid_from_dttm", "prev_t_deg", "t_deg",
        (F.col("t_deg") - F.col("prev_t_deg")).alias("delta"),
    )


def hourly_weather_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's weather resampled to whole UTC hours (the observation valid at each hour)."""
    h = Model(spark, data_dir).weather_history
    span = h.groupBy("airport_rk").agg(
        F.min("valid_from_dttm").alias("_first"), F.max("valid_from_dttm").alias("_last")
    )
    start = F.date_trunc("hour", F.col("_first"))
    start = F.when(start < F.col("_first"), start + F.expr("INTERVAL 1 HOUR")).otherwise(start)
    # An airport whose observations all lie between two whole hours has no row.
    hours = span.filter(start <= F.date_trunc("hour", F.col("_last"))).select(
        F.col("airport_rk").alias("origin_airport_dk"),
        F.explode(F.sequence(start, F.date_trunc("hour", F.col("_last")), F.expr("INTERVAL 1 HOUR"))).alias("hour_utc"),
    )
    g = asof_lookup(
        hours, h, left_key="origin_airport_dk", left_time="hour_utc", right_key="airport_rk",
        right_time="valid_from_dttm", right_cols=WEATHER_COLS + ["valid_from_dttm"], right_end="valid_to_dttm",
    )
    age = (F.unix_micros("hour_utc") - F.unix_micros("valid_from_dttm")) / F.lit(60_000_000)
    return g.select(
        F.col("origin_airport_dk").alias("airport_rk"), "hour_utc", *WEATHER_COLS,
        F.col("valid_from_dttm").alias("observed_at"), age.cast("long").alias("age_minutes"),
    )


def station_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: preamble, blank, data and carriage-return lines and the time span."""
    lines = Model(spark, data_dir).weather_lines
    parsed = sf.parse_lines(lines).groupBy("file_name", "delivered_at").agg(
        F.min("local_time").alias("first_time"), F.max("local_time").alias("last_time")
    )
    skip = F.col("line_no") <= sf.SKIP_LINES
    blank = ~skip & (F.col("line") == "")
    counts = lines.groupBy("file_name", "delivered_at").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(skip, 1)).alias("skipped_lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.count(F.when(~skip & ~blank, 1)).alias("data_lines"),
        F.count(F.when(~skip & ~blank & F.col("line").endswith("\r"), 1)).alias("cr_lines"),
    )
    out = counts.join(parsed, ["file_name", "delivered_at"], "left")
    return out.select(
        "file_name", "delivered_at", "total_lines", "skipped_lines", "blank_lines", "data_lines",
        "first_time", "last_time", "cr_lines",
    )


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose values changed between consecutive deliveries of their file."""
    obs = weather.accepted_observations(Model(spark, data_dir).weather_lines)
    w = Window.partitionBy("file_name", "icao_code", "local_time").orderBy("delivered_at")
    cols = ["temperature", "w_speed", "max_gws", "w_phenomena"]
    prev = obs.select(
        "icao_code", "local_time", "delivered_at", *cols,
        F.lag("delivered_at").over(w).alias("earlier_delivered_at"),
        *[F.lag(c).over(w).alias(f"old_{c}") for c in cols],
    ).filter(F.col("earlier_delivered_at").isNotNull())
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return prev.filter(changed).select(
        "icao_code", "local_time", "earlier_delivered_at",
        F.col("delivered_at").alias("later_delivered_at"),
        "old_temperature", F.col("temperature").alias("new_temperature"),
        "old_w_speed", F.col("w_speed").alias("new_w_speed"),
        "old_max_gws", F.col("max_gws").alias("new_max_gws"),
        "old_w_phenomena", F.col("w_phenomena").alias("new_w_phenomena"),
    )


def late_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations first delivered after an earlier delivery already covered later times.

    The earliest covering delivery is the first delivery whose running
    maximum time passes the observation. Running maxima only change at
    "record" deliveries, which are strictly increasing, so the answer is an
    as-of lookup of the observation time into a file's records (no pairing
    of observations with deliveries).
    """
    obs = weather.accepted_observations(Model(spark, data_dir).weather_lines)
    first = obs.groupBy("file_name", "icao_code", "local_time").agg(
        F.min("delivered_at").alias("first_delivered_at")
    )
    spans = obs.groupBy("file_name", "delivered_at").agg(F.max("local_time").alias("_max_time"))
    w = Window.partitionBy("file_name").orderBy("delivered_at")
    spans = spans.withColumn(
        "_prev_cum", F.max("_max_time").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    records = spans.filter(F.col("_prev_cum").isNull() | (F.col("_max_time") > F.col("_prev_cum")))
    wr = Window.partitionBy("file_name").orderBy("delivered_at")
    records = records.select(
        "file_name", F.col("_max_time").alias("_cum"), F.col("delivered_at").alias("_rec"),
        F.lead("delivered_at").over(wr).alias("_next_rec"),
    )
    firsts = records.groupBy("file_name").agg(F.min("_rec").alias("_first_rec"))
    m = asof_lookup(
        first, records, left_key="file_name", left_time="local_time", right_key="file_name",
        right_time="_cum", right_cols=["_next_rec", "_cum"],
    )
    m = m.join(firsts, "file_name", "left")
    cover = F.when(F.col("_cum").isNull(), F.col("_first_rec")).otherwise(F.col("_next_rec"))
    m = m.withColumn("covered_by_delivered_at", cover)
    return m.filter(F.col("covered_by_delivered_at") < F.col("first_delivered_at")).select(
        "icao_code", "local_time", "first_delivered_at", "covered_by_delivered_at"
    )
