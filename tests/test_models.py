"""Learned models checked on held-out months."""

import os

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from skyledger.plans import models
from skyledger.plans.model import Model


def test_cancellation_risk_scores_rank_june_departures(spark, data_root, scratch):
    path = os.path.join(scratch, "risk-model")
    out = models.cancellation_risk_scores(spark, f"{data_root}/sf0.01", model_path=path)
    assert out.filter(F.month("departure_utc") != 6).count() == 0
    assert out.filter((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0
    # The model has to rank better than the gust at departure does by itself.
    d = Model(spark, f"{data_root}/sf0.01").departures.filter("departure >= '2024-06-01' AND departure < '2024-07-01'")
    by_gust = d.select(F.coalesce("max_gws", F.lit(0.0)).alias("risk"), F.col("cancelled").alias("label"))
    area = lambda df: BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(df.select("risk", F.col("label").cast("double").alias("label")))
    print("areas", area(out), area(by_gust))
    assert area(out) > area(by_gust)
    assert PipelineModel.load(path) is not None


def test_arrival_delay_model_predicts_every_later_flight(spark, data_root, scratch):
    out = models.arrival_delay_model(spark, f"{data_root}/sf0.01", model_path=os.path.join(scratch, "delay"))
    stats = out.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("predicted_arr_delay_min").alias("p"),
        F.sqrt(F.avg((F.col("predicted_arr_delay_min") - F.col("actual_arr_delay_min")) ** 2)).alias("rmse"),
        F.stddev_pop("actual_arr_delay_min").alias("sd"),
        F.min("departure_utc").alias("first"),
    ).first()
    assert stats.n > 0 and stats.p == stats.n
    assert str(stats.first) >= "2024-05-01"
    assert stats.rmse <= 1.05 * stats.sd
