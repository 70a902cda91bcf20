"""Staging, facts and dimension rules on small hand-built loads."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans import airports, flights

L1 = dt.datetime(2024, 2, 5, 3, 0)
L2 = dt.datetime(2024, 2, 20, 14, 5)


def _row(flight_dt="01/15/2024", tm="0830", num="100", origin="AAA", flag=0.0, code=None, delay=5.0, tail="T1", load=L1):
    base = {f.name: None for f in schemas.LANDED_FLIGHTS.fields}
    base.update(
        year=2024, month=1, flight_dt=flight_dt, carrier_code="C1", tail_num=tail, carrier_flight_num=num,
        origin_code=origin, dest_code="BBB", scheduled_dep_tm=tm, cancelled_flg=flag, cancellation_code=code,
        dep_delay_min=delay, distance=100.5, carrier_delay_min=5.0, weather_delay_min=0.0, nas_delay_min=0.0,
        security_delay_min=0.0, late_aircraft_delay_min=0.0, processed_dttm=load,
    )
    return tuple(base[f.name] for f in schemas.LANDED_FLIGHTS.fields)


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_FLIGHTS)


def _dim(spark):
    d = spark.createDataFrame(
        [("KAAA", "AAA", "t", "Alpha", 1, "US", "US-AK", "r", "c", None, "America/Anchorage")],
        schemas.AIRPORT_DIRECTORY,
    )
    return airports.dimension_rows(d)


def test_identical_repeats_count_once_and_null_overwrites(spark):
    rows = [_row(), _row(), _row(delay=None, load=L2)]
    staged = flights.stage(flights.accepted_rows(_frame(spark, rows))).collect()
    assert len(staged) == 1
    assert staged[0]["dep_delay_min"] is None
    assert staged[0]["processed_dttm"] == L2 + dt.timedelta(minutes=5)


def test_conflicting_key_rejects_the_whole_load(spark):
    rows = [_row(num="1"), _row(num="2"), _row(num="1", load=L2), _row(num="1", delay=9.0, load=L2), _row(num="3", load=L2)]
    staged = {r.carrier_flight_num: r for r in flights.stage(flights.accepted_rows(_frame(spark, rows))).collect()}
    assert set(staged) == {"1", "2"}
    assert staged["1"]["processed_dttm"] == L1 + dt.timedelta(minutes=5)
    rejected = [r[0] for r in flights.rejected_loads(_frame(spark, rows)).collect()]
    assert rejected == [L2]


def test_completed_then_cancelled_stays_in_both_facts(spark):
    rows = [_row(), _row(flag=1.0, code="B", load=L2)]
    v = flights.staged_versions(flights.accepted_rows(_frame(spark, rows)))
    dim = _dim(spark)
    completed = flights.completed_fact(v, dim).collect()
    cancelled = flights.cancelled_fact(v, dim).collect()
    assert len(completed) == 1 and len(cancelled) == 1
    assert completed[0]["flight_dttm_local"] == dt.datetime(2024, 1, 15, 17, 30)
    assert completed[0]["delay_reasons_code"] == "Carrier "
    assert cancelled[0]["cancellation_code"] == "B"


def test_unknown_origin_and_other_flags_are_in_neither_fact(spark):
    rows = [_row(origin="ZZZ"), _row(num="2", flag=None), _row(num="3", flag=2.0)]
    v = flights.staged_versions(flights.accepted_rows(_frame(spark, rows)))
    dim = _dim(spark)
    assert flights.completed_fact(v, dim).count() == 0
    assert flights.cancelled_fact(v, dim).count() == 0


def test_dimension_keeps_first_name_and_drops_blank_codes(spark):
    d = spark.createDataFrame(
        [
            (None, "X1", "t", "n", 1, "US", "R", "r", "c", None, "UTC"),
            ("", "X2", "t", "n", 1, "US", "R", "r", "c", None, "UTC"),
            ("KA00", "A00", "t", "beta", 1, "US", "R", "r", "c", None, "UTC"),
            ("KA00", "A00", "t", "Beta", None, "US", "R", "r", "c", None, "UTC"),
            ("KA00", "A00", "t", "Beta", None, "US", "R", "r", "c", None, "UTC"),
            (" ", "B00", "t", "x", 1, "US", "R", "r", "c", None, "UTC"),
        ],
        schemas.AIRPORT_DIRECTORY,
    )
    out = {r.airport_rk: r for r in airports.dimension_rows(d).collect()}
    assert set(out) == {"KA00", " "}
    assert out["KA00"].airport_nm == "Beta"


def test_width_check_rejects_long_values(spark):
    import pytest

    from skyledger.operators.checks import ConstraintViolation

    d = spark.createDataFrame(
        [("KA00", "A00", "t" * 31, "n", 1, "US", "R", "r", "c", None, "UTC")], schemas.AIRPORT_DIRECTORY
    )
    v = airports.dimension_width_violations(airports.dimension_rows(d)).collect()
    assert [(r.column_name, r.value_length, r.width_limit) for r in v] == [("airport_type_code", 31, 30)]
    with pytest.raises(ConstraintViolation):
        airports.checked_dimension(d)


def test_fact_checks_fail_even_when_key_columns_are_not_read(spark):
    import pytest

    # Two staging keys that differ only in date padding meet on one fact key.
    rows = [_row(flight_dt="01/15/2024"), _row(flight_dt="1/15/2024")]
    v = flights.staged_versions(flights.accepted_rows(_frame(spark, rows)))
    with pytest.raises(Exception, match="duplicate key"):
        flights.completed_fact(v, _dim(spark)).select("dest_airport_dk").collect()
    no_zone = spark.createDataFrame(
        [("KAAA", "AAA", "t", "Alpha", 1, "US", "US-AK", "r", "c", None, None)], schemas.AIRPORT_DIRECTORY
    )
    with pytest.raises(Exception):
        flights.completed_fact(flights.staged_versions(flights.accepted_rows(_frame(spark, [_row()]))), airports.dimension_rows(no_zone)).select(
            "dest_airport_dk"
        ).collect()


def test_rows_of_a_load_are_compared_by_hash(spark):
    rows = _frame(spark, [_row(tail=t) for t in (None, "", "")])
    assert flights.distinct_load_rows(rows).columns == [flights.LOAD, *flights.KEY, "row"]
    assert [r.distinct_rows for r in flights.key_conflicts(rows).collect()] == [2]


def test_staging_sorts_no_rows_before_they_are_dealt_by_key(spark):
    loads = _frame(spark, [_row(), _row(delay=7.0, load=L2), _row(num="200")]).repartition(3)
    staged = flights.stage(loads)
    shuffled = staged._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(flight_dt")
    assert len(shuffled) == 2 and "Sort [" in shuffled[0] and "Sort [" not in shuffled[1]
    assert sorted((r.carrier_flight_num, r.dep_delay_min) for r in staged.collect()) == [("100", 7), ("200", 5)]
