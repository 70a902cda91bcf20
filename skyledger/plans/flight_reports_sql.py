"""DuckDB statements stating what the staged-flight reports return.

They run over views named like the raw inputs (flight_records, ...) and are
used by the test suite as an independent statement of each report. The
shared prefix derives the staging table: loads with a key carrying two
distinct rows are rejected, each key keeps its row from the latest accepted
load, and the thirteen measures are rounded half to even to integers.
"""

_MEASURES = [
    "dep_delay_min", "dep_delay_group_num", "arr_delay_min", "arr_delay_group_num", "cancelled_flg",
    "flights_cnt", "distance", "distance_group_num", "carrier_delay_min", "weather_delay_min",
    "nas_delay_min", "security_delay_min", "late_aircraft_delay_min",
]
_TEXT = [
    "year", "month", "flight_dt", "carrier_code", "tail_num", "carrier_flight_num", "origin_code",
    "origin_city_name", "dest_code", "dest_city_name", "scheduled_dep_tm", "actual_dep_tm",
    "wheels_off_tm", "wheels_on_tm", "scheduled_arr_tm", "actual_arr_tm", "cancellation_code",
]
_CASTS = ",\n    ".join(f"CAST(round_even({m}, 0) AS INTEGER) AS {m}" for m in _MEASURES)

STAGED_FLIGHTS_SQL = f"""
WITH load_keys AS (
  SELECT processed_dttm, flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, count(*) AS n
  FROM (SELECT DISTINCT * FROM flight_records)
  GROUP BY ALL
),
rejected AS (SELECT DISTINCT processed_dttm FROM load_keys WHERE n > 1),
accepted AS (
  SELECT * FROM flight_records WHERE processed_dttm NOT IN (SELECT processed_dttm FROM rejected)
),
latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (
    PARTITION BY flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num
    ORDER BY processed_dttm DESC) = 1
),
staged AS (
  SELECT {", ".join(_TEXT)},
    {_CASTS}
  FROM latest
)
"""

AIRPORT_DAILY_OPERATIONS_SQL = STAGED_FLIGHTS_SQL + """
SELECT origin_code, CAST(strptime(flight_dt, '%m/%d/%Y') AS DATE) AS flight_date,
  count(*) AS scheduled,
  count(*) FILTER (WHERE cancelled_flg = 0) AS operated,
  count(*) FILTER (WHERE cancelled_flg = 1) AS cancelled,
  avg(dep_delay_min) FILTER (WHERE cancelled_flg = 0) AS avg_dep_delay_min
FROM staged GROUP BY 1, 2
"""

CARRIER_ON_TIME_PERFORMANCE_SQL = STAGED_FLIGHTS_SQL + """
SELECT carrier_code, year, month, count(*) AS operated,
  count(*) FILTER (WHERE arr_delay_min < 15) AS on_time,
  (count(*) FILTER (WHERE arr_delay_min < 15)) / count(*) AS on_time_share,
  avg(arr_delay_min) AS avg_arr_delay_min
FROM staged WHERE cancelled_flg = 0 AND arr_delay_min IS NOT NULL
GROUP BY 1, 2, 3
"""

DELAY_CAUSE_MINUTES_SQL = STAGED_FLIGHTS_SQL + """
SELECT origin_code, year, month, count(*) AS operated,
  count(*) FILTER (WHERE carrier_delay_min IS NOT NULL OR weather_delay_min IS NOT NULL
    OR nas_delay_min IS NOT NULL OR security_delay_min IS NOT NULL
    OR late_aircraft_delay_min IS NOT NULL) AS flights_with_causes,
  CAST(coalesce(sum(carrier_delay_min), 0) AS BIGINT) AS carrier_min,
  CAST(coalesce(sum(weather_delay_min), 0) AS BIGINT) AS weather_min,
  CAST(coalesce(sum(nas_delay_min), 0) AS BIGINT) AS nas_min,
  CAST(coalesce(sum(security_delay_min), 0) AS BIGINT) AS security_min,
  CAST(coalesce(sum(late_aircraft_delay_min), 0) AS BIGINT) AS late_aircraft_min
FROM staged WHERE cancelled_flg = 0 GROUP BY 1, 2, 3
"""

ROUTE_PERFORMANCE_SQL = STAGED_FLIGHTS_SQL + """
SELECT origin_code, dest_code,
  count(*) FILTER (WHERE cancelled_flg IN (0, 1)) AS flights,
  count(*) FILTER (WHERE cancelled_flg = 1) AS cancelled,
  CASE WHEN count(*) FILTER (WHERE cancelled_flg IN (0, 1)) > 0
    THEN (count(*) FILTER (WHERE cancelled_flg = 1)) / (count(*) FILTER (WHERE cancelled_flg IN (0, 1))) END
    AS cancel_rate,
  avg(arr_delay_min) FILTER (WHERE cancelled_flg = 0) AS avg_arr_delay_min,
  avg(distance) AS avg_distance
FROM staged GROUP BY 1, 2
"""

DEPARTURE_BANKS_SQL = STAGED_FLIGHTS_SQL + """
SELECT origin_code, dep_hour, scheduled, cancelled,
  scheduled / sum(scheduled) OVER (PARTITION BY origin_code) AS share_of_airport
FROM (
  SELECT origin_code, CAST(substr(scheduled_dep_tm, 1, 2) AS INTEGER) AS dep_hour,
    count(*) AS scheduled, count(*) FILTER (WHERE cancelled_flg = 1) AS cancelled
  FROM staged GROUP BY 1, 2)
"""

MONTHLY_CANCELLATION_RATE_BY_REASON_SQL = STAGED_FLIGHTS_SQL + """
SELECT year, month, origin_code, count(*) AS flights,
  count(*) FILTER (WHERE cancelled_flg = 1) AS cancelled,
  count(*) FILTER (WHERE cancelled_flg = 1 AND cancellation_code = 'A') AS carrier_cancelled,
  count(*) FILTER (WHERE cancelled_flg = 1 AND cancellation_code = 'B') AS weather_cancelled,
  count(*) FILTER (WHERE cancelled_flg = 1 AND cancellation_code = 'C') AS technical_cancelled,
  count(*) FILTER (WHERE cancelled_flg = 1 AND cancellation_code = 'D') AS other_cancelled,
  (count(*) FILTER (WHERE cancelled_flg = 1)) / count(*) AS cancel_rate
FROM staged WHERE cancelled_flg IN (0, 1) GROUP BY 1, 2, 3
"""

TOP_CANCELLATION_DAYS_SQL = STAGED_FLIGHTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY cancelled DESC, origin_code, flight_date) AS INTEGER) AS rank,
  origin_code, flight_date, cancelled, weather_cancelled
FROM (
  SELECT origin_code, CAST(strptime(flight_dt, '%m/%d/%Y') AS DATE) AS flight_date,
    count(*) AS cancelled, count(*) FILTER (WHERE cancellation_code = 'B') AS weather_cancelled
  FROM staged WHERE cancelled_flg = 1 GROUP BY 1, 2)
ORDER BY rank LIMIT 10
"""

FLIGHT_KEY_CONFLICTS_SQL = """
SELECT CAST(processed_dttm AT TIME ZONE 'UTC' AS TIMESTAMP) AS processed_dttm, flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM flight_records)
GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_REPORT_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM flight_records),
k AS (SELECT processed_dttm, flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, count(*) AS n
      FROM d GROUP BY ALL),
r AS (SELECT processed_dttm, count(*) AS rows FROM flight_records GROUP BY 1)
SELECT CAST(r.processed_dttm AT TIME ZONE 'UTC' AS TIMESTAMP) AS processed_dttm, r.rows, CAST(sum(k.n) AS BIGINT) AS distinct_rows,
  CAST(r.rows - sum(k.n) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE k.n > 1) AS conflicting_keys
FROM r JOIN k USING (processed_dttm) GROUP BY r.processed_dttm, r.rows
"""

TAIL_DAILY_ROTATIONS_SQL = STAGED_FLIGHTS_SQL + """
SELECT tail_num, CAST(strptime(flight_dt, '%m/%d/%Y') AS DATE) AS flight_date, count(*) AS legs,
  min(scheduled_dep_tm) AS first_dep_tm, max(scheduled_dep_tm) AS last_dep_tm,
  arg_min(origin_code, scheduled_dep_tm || '|' || carrier_flight_num) AS first_origin,
  (SELECT count(DISTINCT a) FROM unnest(list(origin_code) || list(dest_code)) AS t(a)) AS airports
FROM staged WHERE cancelled_flg = 0 AND tail_num IS NOT NULL AND tail_num <> ''
GROUP BY 1, 2
"""

REPORTS_SQL = {
    "airport_daily_operations": AIRPORT_DAILY_OPERATIONS_SQL,
    "carrier_on_time_performance": CARRIER_ON_TIME_PERFORMANCE_SQL,
    "delay_cause_minutes": DELAY_CAUSE_MINUTES_SQL,
    "route_performance": ROUTE_PERFORMANCE_SQL,
    "departure_banks": DEPARTURE_BANKS_SQL,
    "monthly_cancellation_rate_by_reason": MONTHLY_CANCELLATION_RATE_BY_REASON_SQL,
    "top_cancellation_days": TOP_CANCELLATION_DAYS_SQL,
    "flight_key_conflicts": FLIGHT_KEY_CONFLICTS_SQL,
    "duplicate_report_lines": DUPLICATE_REPORT_LINES_SQL,
    "tail_daily_rotations": TAIL_DAILY_ROTATIONS_SQL,
}
