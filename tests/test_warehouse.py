"""Keyed upserts, whole-table publishes and replays over stored tables."""

import os

from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans import jobs
from skyledger.plans.model import Model
from skyledger.session import checkpoint_root
from skyledger.sources.warehouse import Warehouse


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_upsert_is_idempotent_and_null_overwrites(spark, scratch):
    wh = Warehouse(spark, scratch)
    a = spark.createDataFrame([("k1", "m1", 1), ("k2", "m1", 2), ("k3", "m2", 3)], "k string, p string, v int")
    b = spark.createDataFrame([("k2", "m1", None), ("k4", "m2", 4)], "k string, p string, v int")
    wh.upsert("t", a, ["k"], ["p"])
    wh.upsert("t", b, ["k"], ["p"])
    once = _rows(wh.read("t"), ["k", "v"])
    wh.upsert("t", b, ["k"], ["p"])
    assert _rows(wh.read("t"), ["k", "v"]) == once == [("k1", 1), ("k2", None), ("k3", 3), ("k4", 4)]


def test_upsert_rejects_duplicate_keys_before_writing(spark, scratch):
    import pytest

    from skyledger.operators.checks import ConstraintViolation

    wh = Warehouse(spark, scratch)
    a = spark.createDataFrame([("k1", "m1", 1)], "k string, p string, v int")
    wh.upsert("t", a, ["k"], ["p"])
    dup = spark.createDataFrame([("k1", "m1", 5), ("k1", "m1", 6)], "k string, p string, v int")
    with pytest.raises(ConstraintViolation):
        wh.upsert("t", dup, ["k"], ["p"])
    assert _rows(wh.read("t"), ["k", "v"]) == [("k1", 1)]


def test_replace_publishes_whole_versions(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("m", spark.createDataFrame([(1,), (2,)], "x int"))
    wh.replace("m", spark.createDataFrame([(3,)], "x int"))
    assert _rows(wh.read("m"), ["x"]) == [(3,)]


def test_flight_replay_equals_one_pass_and_reruns(spark, scratch, data_root):
    data = f"{data_root}/sf0.001"
    replay = jobs.FlightReplay(spark, data, scratch)
    replay.run()
    cols = [f.name for f in schemas.COMPLETED_FLIGHTS.fields]
    after = _rows(replay.wh.read(jobs.COMPLETED, schemas.COMPLETED_FLIGHTS), cols)
    full = _rows(Model(spark, data).completed, cols)
    assert after == full
    # Re-running the last intervals as a backfill changes nothing.
    replay.run(start=replay.intervals()[-2])
    assert _rows(replay.wh.read(jobs.COMPLETED, schemas.COMPLETED_FLIGHTS), cols) == full
    staged_cols = [f.name for f in schemas.STAGED_FLIGHTS.fields]
    assert _rows(replay.wh.read(jobs.STG_FLIGHTS, schemas.STAGED_FLIGHTS), staged_cols) == _rows(
        Model(spark, data).staged, staged_cols
    )


def test_weather_replay_equals_full_build(spark, scratch, data_root):
    data = f"{data_root}/sf0.001"
    replay = jobs.WeatherReplay(spark, data, scratch)
    replay.run()
    replay.run()
    cols = ["airport_rk", "w_speed", "max_gws", "t_deg", "w_phenomena", "valid_from_dttm", "valid_to_dttm"]
    got = _rows(replay.wh.read(jobs.DDS_WEATHER, schemas.WEATHER_HISTORY), cols)
    assert got == _rows(Model(spark, data).weather_history, cols)


def test_a_first_batch_is_written_once_and_leaves_no_copy(spark, scratch):
    wh = Warehouse(spark, scratch)
    kept = lambda: {f for _, folders, _ in os.walk(checkpoint_root(spark).removeprefix("file:")) for f in folders if f.startswith("rdd-")}
    before = kept()
    wh.upsert("t", spark.range(10).selectExpr("id", "id % 2 AS part"), ["id"], ["part"])
    wh.upsert("t", spark.range(5, 15).selectExpr("id", "id % 2 AS part"), ["id"], ["part"])
    assert wh.read("t").count() == 15
    assert kept() == before and os.listdir(f"{scratch}/_batches") == []
