"""Whether weather explains cancellations and delays, and how airports recover from storms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import has_text
from ..operators.asof import asof_lookup
from ..session import new_run_root
from ..sources.warehouse import Warehouse
from . import flights as fl
from . import jobs
from .model import Model
from .weather_impact import with_arrival_weather
from .weather_reports import wind_episodes

CAUSES = "dds_completed_delay_causes"


def bad_weather(prefix: str = "", wind: float = 10.0, gust: float = 15.0) -> Column:
    """Strong wind, strong gusts or any phenomenon; what isn't known is not bad."""
    signs = (F.col(f"{prefix}w_speed") >= wind, F.col(f"{prefix}max_gws") >= gust, has_text(f"{prefix}w_phenomena"))
    return reduce(Column.__or__, (F.coalesce(sign, F.lit(False)) for sign in signs))


def weather_reason_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and cancellation code: was the weather bad at the origin, only at the destination, or at neither?"""
    m = Model(spark, data_dir)
    rows = fl.fact(fl.cancelled_rows(m.versions, m.dimension, small_dim=m.small_dim, also=["scheduled_arr_tm"]), schemas.CANCELLED_KEY)
    rows = m.with_weather(rows, "sched_dttm_local")
    rows = with_arrival_weather(m, rows, "dest_airport_dk", "sched_dttm_local", prefix="dest_")
    here, there = bad_weather(), bad_weather("dest_")
    known = F.col("weather_valid_from").isNotNull() & F.col("dest_weather_valid_from").isNotNull()
    n = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    return rows.groupBy("origin_airport_dk", "cancellation_code").agg(
        F.count(F.lit(1)).alias("cancelled"),
        n(here, "bad_at_origin"), n(~here & there, "bad_at_destination_only"),
        n(~here & ~there & known, "calm"), n(~here & ~there & ~known, "unclear"),
    )


def store_delay_causes(wh: Warehouse, m: Model) -> DataFrame:
    """Keep each completed flight's minutes by cause in a table beside the fact, which only has their sum."""
    rows = fl.fact(fl.completed_rows(m.versions, m.dimension, small_dim=m.small_dim, also=schemas.DELAY_CAUSES), schemas.COMPLETED_KEY)
    jobs._upsert_fact(wh, CAUSES, rows.select(*schemas.COMPLETED_KEY, *schemas.DELAY_CAUSES, fl.LOAD), schemas.COMPLETED_KEY, "flight_dttm_local")
    return wh.read(CAUSES, schemas.COMPLETED_CAUSES)


def weather_delay_by_conditions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Delay minutes put down to weather and to other causes, by wind and phenomena at departure."""
    m = Model(spark, data_dir)
    causes = store_delay_causes(Warehouse(spark, root or new_run_root(spark, "delay-causes")), m)
    rows = m.with_weather(causes, "flight_dttm_local")
    minutes = lambda c: F.coalesce(F.col(c), F.lit(0))
    others = sum((minutes(c) for c in schemas.DELAY_CAUSES if c != "weather_delay_min"), F.lit(0))
    band = (F.floor(F.col("w_speed") / 5) * 5).cast("double")
    out = rows.groupBy("origin_airport_dk", band.alias("wind_band"), F.coalesce(has_text("w_phenomena"), F.lit(False)).alias("phenomena")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("weather_delay_min") > 0, 1)).alias("weather_delayed"),
        F.sum(minutes("weather_delay_min")).cast("long").alias("weather_min"),
        F.sum(others).cast("long").alias("other_min"),
    )
    total = F.col("weather_min") + F.col("other_min")
    return out.withColumn("weather_share", F.when(total != 0, F.col("weather_min") / total))


def storm_recovery(spark: SparkSession, data_dir: str, after_hours: int = 6, on_time_min: int = 15) -> DataFrame:
    """What each high-wind episode did to an airport's departures, and how soon they ran on time again.

    Each departure belongs to the last episode that began before it, so the
    time after an episode ends where the next one starts.
    """
    m = Model(spark, data_dir)
    episodes = wind_episodes(spark, data_dir).select("airport_rk", "episode_start", "episode_end").checkpoint(eager=True)
    flown = fl.scheduled_departures(m.staged.filter("cancelled_flg IN (0, 1)"), m.dimension, m.small_dim)
    flown = flown.select(F.col("origin_code").alias("airport_rk"), "departure", "cancelled_flg", "dep_delay_min")
    flown = asof_lookup(
        flown, episodes, left_key="airport_rk", left_time="departure", right_key="airport_rk",
        right_time="episode_start", right_cols=["episode_start", "episode_end"],
    ).filter("episode_start IS NOT NULL")
    end, departure, operated = F.col("episode_end"), F.col("departure"), F.col("cancelled_flg") == 0
    during = departure < end
    after = ~during & (departure < end + F.expr(f"INTERVAL {int(after_hours)} HOURS"))
    on_time = F.min(F.when(~during & operated & (F.col("dep_delay_min") < on_time_min), departure))

    def figures(when: Column, suffix: str) -> list[Column]:
        return [
            F.count(F.when(when, 1)).alias(f"departures{suffix}"),
            F.count(F.when(when & ~operated, 1)).alias(f"cancelled{suffix}"),
            F.avg(F.when(when & operated, F.col("dep_delay_min"))).alias(f"avg_dep_delay{suffix}_min"),
        ]

    wait = F.floor((F.unix_micros(on_time) - F.unix_micros(F.max("episode_end"))) / 60_000_000).cast("long")
    found = flown.groupBy("airport_rk", "episode_start").agg(*figures(during, ""), *figures(after, "_after"), wait.alias("minutes_to_on_time"))
    none = {c: 0 for c in ("departures", "cancelled", "departures_after", "cancelled_after")}
    return episodes.join(found, ["airport_rk", "episode_start"], "left").fillna(none)
