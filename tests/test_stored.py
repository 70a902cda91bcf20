"""A stored warehouse that grows file by file equals one built at once."""

import os

from pyspark.sql import functions as F

from skyledger.plans import stored
from skyledger.plans.model import Model


def _rows(df, without=("processed_dttm", "delivered_at")):
    cols = [c for c in df.columns if c not in without]
    return sorted(map(str, df.select(*cols).collect()))


def test_advancing_equals_building_at_once(spark, scratch, data_root):
    data = f"{data_root}/sf0.001"
    report = {r.table_name: r for r in stored.advance_warehouse(spark, data, root=scratch).collect()}
    store, full = stored.StoredWarehouse(spark, scratch), Model(spark, data)
    want = dict(stage_flights=full.staged, stage_weather=full.weather_staged, build_completed_flights=full.completed, build_cancelled_flights=full.cancelled,
                build_weather_history=full.weather_history, cancelled_base=full.cancelled_base(), cancelled_with_weather=full.cancelled_with_weather)
    for name, (df, _) in store.tables().items():
        assert _rows(df) == _rows(want[name]), name
        r = report[name]
        assert r.rows_before == r.updated + r.unchanged and r.rows_after == r.rows_before + r.inserted == df.count()
    assert sum(r.inserted for r in report.values()) > 0
    # The marts come from stored tables: the raw files are not read again.
    plan = store.model.cancelled_with_weather._jdf.queryExecution().optimizedPlan().toString()
    assert "weather_lines" not in plan and "scheduled_dep_tm" not in plan


def test_withdrawn_load_leaves_no_trace(spark, scratch, data_root):
    data, left = f"{data_root}/sf0.01", f"{scratch}/left"
    os.makedirs(left)
    for table in ("airport_directory", "weather_lines"):
        os.symlink(f"{data}/{table}.parquet", f"{left}/{table}.parquet")
    landed = spark.read.parquet(f"{data}/flight_records.parquet")
    stamp = landed.filter("processed_dttm < '2024-06-01'").agg(F.max("processed_dttm")).first()[0]
    landed.filter(F.col("processed_dttm") != F.lit(stamp)).write.parquet(f"{left}/flight_records.parquet")
    report = {r.table_name: r for r in stored.withdraw_flight_load(spark, data, root=f"{scratch}/warehouse").collect()}
    store, full = stored.StoredWarehouse(spark, f"{scratch}/warehouse"), Model(spark, left)
    want = dict(stage_flights=full.staged, build_completed_flights=full.completed, build_cancelled_flights=full.cancelled, cancelled_base=full.cancelled_base(), cancelled_with_weather=full.cancelled_with_weather)
    assert report.keys() == want.keys()
    for name, df in want.items():
        assert _rows(store.tables()[name][0]) == _rows(df), name
        r = report[name]
        assert r.rows_before == r.removed + r.restored + r.unchanged and r.rows_after == r.restored + r.unchanged == df.count()
    assert report["stage_flights"].restored > 0
    before = _rows(store.fingerprints(), ())
    store.withdraw_load(stamp)
    assert _rows(store.fingerprints(), ()) == before


def test_reports_from_stored_tables_equal_those_from_landed_rows(spark, scratch, data_root):
    data = f"{data_root}/sf0.001"
    totals = {r.report_name: r for r in stored.refresh_reports(spark, data, root=scratch).collect()}
    store = stored.StoredWarehouse(spark, scratch)
    assert {r.cancelled for name, r in totals.items() if name != "weather_delay_summary"} == {store.model.cancelled_with_weather.count()}
    rounded = lambda df: df.select(*[F.round(c, 9).alias(c) if kind == "double" else c for c, kind in df.dtypes])
    for name, (report, _) in stored.REPORTS.items():
        rows = store.wh.read(f"report_{name}")
        assert _rows(rounded(rows)) == _rows(rounded(report(spark, data))), name
        assert totals[name].row_count == rows.count()
    again = {r.report_name: r for r in stored.write_reports(store).collect()}
    assert again == totals


def test_repeated_rows_of_a_file_count_once(spark):
    row = lambda key, day, content: (key, "", day, day, content)
    rows = [row("a", 1, 10), row("a", 1, 10), row("a", 2, 11), row("a", 2, 11), row("b", 2, 5), row("b", 2, 5), row("c", 1, 7), row("c", 1, 7)]
    rows = spark.createDataFrame(rows, "key string, icao_code string, arrived_at int, version int, _content long")
    held = spark.createDataFrame([("c", 0, 6)], "key string, _version int, _old long")
    assert sorted(map(tuple, stored.count_effects(rows, held, ["key"]).collect())) == [("", 1, 1, 1), ("", 2, 1, 1)]


def test_versions_are_dealt_by_flight_before_they_are_sorted(spark):
    rows = [("1/1/2024", "0900", "AA", "1", 5, 1, "first"), ("1/1/2024", "0900", "AA", "1", 5, 2, "second"), ("1/1/2024", "0900", "AA", "1", 10, 3, "third")]
    versions = spark.createDataFrame(rows, "flight_dt string, scheduled_dep_tm string, carrier_code string, carrier_flight_num string, processed_dttm int, landed_at int, tail_num string")
    last = stored.per_interval(versions)
    assert sorted(r.tail_num for r in last.collect()) == ["second", "third"]
    assert last._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Sort [") == 1
