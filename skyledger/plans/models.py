"""Learned models: cancellation risk and expected arrival delay.

Features come from the warehouse (weather at departure, airport, time); the
models are Spark ML pipelines trained and applied on the cluster and saved
for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import flight_wall_time, wall_to_utc
from ..session import new_run_root, stored
from .flights import KEY
from .model import Model

# Phenomenon keywords turned into indicator features.
PHENOMENA_WORDS = ["snow", "rain", "freezing", "fog", "thunder", "storm", "drizzle", "ice", "blizzard", "squall"]


def weather_features(df: DataFrame) -> DataFrame:
    """Numeric weather features with explicit missing-value indicators."""
    low = F.lower(F.coalesce(F.col("w_phenomena"), F.lit("")))
    out = df.withColumns(
        {
            "f_has_wx": F.col("weather_valid_from").isNotNull().cast("double"),
            "f_wind": F.coalesce(F.col("w_speed"), F.lit(0.0)),
            "f_gust": F.coalesce(F.col("max_gws"), F.lit(0.0)),
            "f_temp": F.coalesce(F.col("t_deg"), F.lit(0.0)),
            "f_cold": F.coalesce((F.col("t_deg") < 0).cast("double"), F.lit(0.0)),
            "f_windy": F.coalesce((F.col("w_speed") >= 10).cast("double"), F.lit(0.0)),
            "f_gusty": F.coalesce((F.col("max_gws") >= 15).cast("double"), F.lit(0.0)),
        }
    )
    return out.withColumns({f"f_{w}": low.contains(w).cast("double") for w in PHENOMENA_WORDS})


WEATHER_FEATURES = ["f_has_wx", "f_wind", "f_gust", "f_temp", "f_cold", "f_windy", "f_gusty"] + [
    f"f_{w}" for w in PHENOMENA_WORDS
]

# Phenomena that mark a severe weather kind on a station day.
SEVERE_PATTERN = "heavy|blowing|freezing|thunder|squall|storm|blizzard|and snow"
DAY_FEATURES = ["d_has", "d_wind", "d_gust", "d_tmin", "d_obs", "d_kinds", "d_severe"]


def station_days(m: Model) -> DataFrame:
    """Weather per airport and local calendar day: peaks, kinds of phenomena, severe kinds.

    Bad-weather days show several severe phenomena, high wind and gusts over
    the whole local day, which the single observation at departure misses.
    """
    zones = m.dimension.select("icao_code", F.col("iata_code").alias("origin_airport_dk"))
    s = m.weather_staged.join(zones, "icao_code")
    low = F.trim(F.lower(F.col("w_phenomena")))
    return s.groupBy("origin_airport_dk", F.to_date("local_time").alias("local_day")).agg(
        F.max("w_speed").alias("d_wind"),
        F.max("max_gws").alias("d_gust"),
        F.min("temperature").alias("d_tmin"),
        F.count(F.lit(1)).cast("double").alias("d_obs"),
        F.count_distinct(F.when(low != "", low)).cast("double").alias("d_kinds"),
        F.count_distinct(F.when(low.rlike(SEVERE_PATTERN), low)).cast("double").alias("d_severe"),
    )


def with_day_features(df: DataFrame, m: Model, time_col: str) -> DataFrame:
    """Join the origin's local-day weather to each departure (missing days give zeros)."""
    zones = m.dimension.select(F.col("iata_code").alias("origin_airport_dk"), F.col("time_zone").alias("_tz"))
    zones = zones.filter(F.col("origin_airport_dk").isNotNull())
    d = df.join(zones, "origin_airport_dk", "left").withColumn(
        "local_day", F.to_date(F.from_utc_timestamp(F.col(time_col), F.col("_tz")))
    )
    d = d.join(station_days(m), ["origin_airport_dk", "local_day"], "left")
    d = d.withColumn("d_has", F.col("d_obs").isNotNull().cast("double"))
    return d.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in DAY_FEATURES}).drop("_tz")


def _encoded(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
    return stages


def departures(m: Model) -> DataFrame:
    """Every departure with its label and what is known when it leaves: weather, airport and hour."""
    d = m.departures.withColumnsRenamed({"departure": "departure_utc", "cancelled": "label"})
    return weather_features(d.withColumn("hour_s", F.hour("departure_utc").cast("string")))


def cancellation_risk_scores(
    spark: SparkSession, data_dir: str, split: str = "2024-06-01", model_path: str | None = None
) -> DataFrame:
    """Train cancellation risk on departures before `split` and score the month from `split`.

    Only the weather observed by departure, the airport and the hour are used.
    """
    m = Model(spark, data_dir)
    d = departures(m).select("carrier_flight_num", "departure_utc", "origin_airport_dk", "hour_s", "label", *WEATHER_FEATURES)
    d = stored(d, "departures")
    cut = F.lit(split).cast("timestamp")
    train = d.filter(F.col("departure_utc") < cut)
    score = d.filter((F.col("departure_utc") >= cut) & (F.col("departure_utc") < F.add_months(cut, 1)))
    cats = ["origin_airport_dk", "hour_s"]
    assembler = VectorAssembler(
        inputCols=WEATHER_FEATURES + [f"{c}_oh" for c in cats], outputCol="features"
    )
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.001)
    model = Pipeline(stages=_encoded(cats) + [assembler, lr]).fit(train)
    path = model_path or f"{new_run_root(spark, 'models')}/cancellation_risk"
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(score)
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "carrier_flight_num", "departure_utc", "origin_airport_dk",
        F.col("label").cast("int").alias("label"), risk.alias("risk"),
    )


def arrival_delay_model(
    spark: SparkSession, data_dir: str, split: str = "2024-05-01", model_path: str | None = None
) -> DataFrame:
    """Train expected arrival delay on operated flights before `split`, predict the later ones.

    A regularised linear model over one-hot route, carrier and hour plus the
    departure and local-day weather; arrival delay is mostly noise with
    respect to these features, so the model stays simple and cheap.

    Features: origin, destination, carrier, scheduled local hour and the weather
    valid at the origin at departure. Output: one row per predicted flight with
    the actual and predicted delay.
    """
    m = Model(spark, data_dir)
    zones = m.dimension.select(F.col("iata_code").alias("origin_airport_dk"), "time_zone").filter(
        F.col("origin_airport_dk").isNotNull()
    )
    ops = m.staged.filter((F.col("cancelled_flg") == 0) & F.col("arr_delay_min").isNotNull())
    ops = ops.withColumnRenamed("origin_code", "origin_airport_dk").select(*KEY, "origin_airport_dk", "dest_code", "arr_delay_min")
    ops = ops.join(zones, "origin_airport_dk")
    ops = ops.withColumn(
        "departure_utc", wall_to_utc(flight_wall_time("flight_dt", "scheduled_dep_tm"), F.col("time_zone"))
    )
    d = with_day_features(m.with_weather(ops, "departure_utc"), m, "departure_utc")
    d = weather_features(d).withColumns(
        {
            "hour_s": F.substring("scheduled_dep_tm", 1, 2),
            "label": F.col("arr_delay_min").cast("double"),
        }
    )
    cats = ["origin_airport_dk", "dest_code", "carrier_code", "hour_s"]
    d = stored(d.select(*KEY, "origin_airport_dk", "dest_code", "departure_utc", "arr_delay_min", "hour_s", "label", *WEATHER_FEATURES, *DAY_FEATURES), "operated-flights")
    cut = F.lit(split).cast("timestamp")
    train = d.filter(F.col("departure_utc") < cut)
    test = d.filter(F.col("departure_utc") >= cut)
    assembler = VectorAssembler(
        inputCols=WEATHER_FEATURES + DAY_FEATURES + [f"{c}_oh" for c in cats], outputCol="features"
    )
    lr = LinearRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    model = Pipeline(stages=_encoded(cats) + [assembler, lr]).fit(train)
    path = model_path or f"{new_run_root(spark, 'models')}/arrival_delay"
    model.write().overwrite().save(path)
    pred = PipelineModel.load(path).transform(test)
    return pred.select(
        "flight_dt", "scheduled_dep_tm", "carrier_code", "carrier_flight_num", "origin_airport_dk",
        "dest_code", "departure_utc", F.col("arr_delay_min").cast("double").alias("actual_arr_delay_min"),
        F.col("prediction").alias("predicted_arr_delay_min"),
    )
