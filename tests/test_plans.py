"""Plan checks: broadcast dimension joins, pushed filters and pruned columns, no Python UDFs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions.time import in_interval
from skyledger.plans import flight_reports, marts
from skyledger.plans.model import Model
from skyledger.sources import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_no_python_udfs_in_key_queries(spark, folder):
    for df in [
        marts.cancellation_weather_summary(spark, folder),
        flight_reports.airport_daily_operations(spark, folder),
        marts.completed_with_departure_weather(spark, folder),
    ]:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimension_joins_are_broadcast(spark, folder):
    m = Model(spark, folder)
    assert m.small_dim
    base = m.cancelled_base()
    base.collect()
    assert "BroadcastHashJoin" in _plan(base)


def test_increment_filter_reaches_the_scan(spark, folder):
    fr = inputs.flight_records(spark, folder)
    start, end = dt.datetime(2024, 2, 5, 3, 0), dt.datetime(2024, 2, 5, 3, 5)
    df = fr.filter(in_interval("processed_dttm", start, end)).select("carrier_code", "processed_dttm")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(processed_dttm), GreaterThanOrEqual(processed_dttm" in plan
    # Only the two needed columns are read.
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "carrier_code" in read_schema and "tail_num" not in read_schema


@pytest.mark.parametrize("table, spread_by", [("staged", "flight_dt"), ("weather_staged", "icao_code")])
def test_staging_shuffles_once_and_by_key(spark, folder, table, spread_by):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the plan that large inputs get
    try:
        exchanges = [line for line in _plan(getattr(Model(spark, folder), table)).splitlines() if "Exchange hashpartitioning" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(exchanges) == 1 and spread_by in exchanges[0]
    assert "processed_dttm" not in exchanges[0] and "delivered_at" not in exchanges[0]
