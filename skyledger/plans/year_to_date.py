"""Year-to-date figures from monthly summaries that can be merged.

A summary holds counts and two sketches, for distinct aircraft and for arrival
delays. Figures of any span of months come from their summaries alone, so a new
month is added without going back to the flights of earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import new_run_root
from ..sources.warehouse import Warehouse
from .model import Model

SUMMARIES = "airport_month_summaries"
# Sizes of the sketches: under 1% standard error of distinct aircraft, under 0.5% error of ranks.
TAIL_SKETCH, DELAY_SKETCH = 14, 800


def summarise(staged: DataFrame) -> DataFrame:
    """One summary per origin, year and month of flights that are known to have operated or not."""
    flown, cut = F.col("cancelled_flg") == 0, F.col("cancelled_flg") == 1
    return staged.filter("cancelled_flg IN (0, 1)").groupBy("origin_code", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(cut, 1)).alias("cancelled"),
        F.count(F.when(cut & (F.col("cancellation_code") == "B"), 1)).alias("weather_cancelled"),
        F.hll_sketch_agg(F.when(flown & (F.col("tail_num") != ""), F.col("tail_num")), TAIL_SKETCH).alias("tails"),
        F.kll_sketch_agg_bigint(F.when(flown, F.col("arr_delay_min").cast("long")), DELAY_SKETCH).alias("delays"),
    )


def store_summaries(wh: Warehouse, staged: DataFrame, months: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Write the summaries of the given (year, month) pairs, by default of all, in place of older ones."""
    if months is not None:
        chosen = F.lit(False)
        for year, month in months:
            chosen |= (F.col("year") == year) & (F.col("month") == month)
        staged = staged.filter(chosen)
    wh.replace_partitions(SUMMARIES, summarise(staged), ["year", "month"])
    return wh.read_partitions(SUMMARIES, schemas.MONTH_SUMMARIES)


def merge_to_date(summaries: DataFrame) -> DataFrame:
    """Per origin and month, the figures from the start of the year to the end of that month."""
    last = summaries.groupBy("year").agg(F.max("month").alias("_last"))  # one row per year
    # A month counts in itself and in every later one, at most twelve.
    spread = summaries.join(F.broadcast(last), "year").withColumn("month", F.explode(F.sequence("month", "_last")))
    merged = spread.groupBy("origin_code", "year", "month").agg(
        *[F.sum(c).alias(c) for c in ("flights", "cancelled", "weather_cancelled")],
        F.hll_sketch_estimate(F.hll_union_agg("tails")).cast("double").alias("tails_estimate"),
        F.kll_merge_agg_bigint("delays").alias("_delays"),
    )
    median = F.when(F.kll_sketch_get_n_bigint("_delays") > 0, F.kll_sketch_get_quantile_bigint("_delays", F.lit(0.5)))
    return merged.withColumn("median_arr_delay_min", median.cast("double")).drop("_delays")


def year_to_date_airport_figures(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flights, cancellations, aircraft and median delay per airport from January to each month."""
    wh = Warehouse(spark, root or new_run_root(spark, "year-to-date"))
    return merge_to_date(store_summaries(wh, Model(spark, data_dir).staged))
