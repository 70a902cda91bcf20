"""DuckDB statements for load-level, leg-level and station-file reports.

Built on the warehouse prefix of `marts_sql`; used by the test suite as an
independent statement of each report.
"""

from .marts_sql import WAREHOUSE_SQL

LATE_AIRCRAFT_CHAINS_SQL = WAREHOUSE_SQL + """
SELECT flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, tail_num,
  CAST(row_number() OVER w AS INTEGER) AS leg_no,
  lag(carrier_flight_num) OVER w AS prev_carrier_flight_num,
  CAST(lag(round_even(arr_delay_min, 0)) OVER w AS INTEGER) AS prev_arr_delay_min,
  CAST(round_even(dep_delay_min, 0) AS INTEGER) AS dep_delay_min,
  CAST(round_even(late_aircraft_delay_min, 0) AS INTEGER) AS late_aircraft_delay_min
FROM staged
WHERE round_even(cancelled_flg, 0) = 0 AND tail_num IS NOT NULL AND tail_num <> ''
WINDOW w AS (PARTITION BY tail_num, flight_dt ORDER BY scheduled_dep_tm, carrier_code, carrier_flight_num)
"""

TOP_DELAYED_ROUTES_SQL = WAREHOUSE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay_min DESC, origin_code, dest_code) AS INTEGER) AS rank,
  origin_code, dest_code, operated, avg_arr_delay_min
FROM (SELECT origin_code, dest_code, count(*) AS operated, avg(round_even(arr_delay_min, 0)) AS avg_arr_delay_min
      FROM staged WHERE round_even(cancelled_flg, 0) = 0 AND arr_delay_min IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) >= 100)
ORDER BY rank LIMIT 20
"""

FLIGHT_REVISION_LOG_SQL = WAREHOUSE_SQL + """
SELECT flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, count(*) AS loads,
  min(processed_dttm) AS first_landed, max(processed_dttm) AS last_landed,
  arg_min(cancelled_flg, processed_dttm) AS first_cancelled_flg, arg_max(cancelled_flg, processed_dttm) AS last_cancelled_flg,
  count(DISTINCT struct_pack(
    year, month, tail_num, origin_code, origin_city_name, dest_code, dest_city_name, actual_dep_tm,
    dep_delay_min, dep_delay_group_num, wheels_off_tm, wheels_on_tm, scheduled_arr_tm, actual_arr_tm,
    arr_delay_min, arr_delay_group_num, cancelled_flg, cancellation_code, flights_cnt, distance,
    distance_group_num, carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min,
    late_aircraft_delay_min)) > 1 AS values_changed
FROM (SELECT DISTINCT * FROM landed WHERE processed_dttm NOT IN (SELECT processed_dttm FROM rejected))
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

FLIGHT_LOAD_RECONCILIATION_SQL = WAREHOUSE_SQL + """
, loads AS (SELECT processed_dttm, count(*) AS landed_rows FROM landed GROUP BY 1),
keyed AS (
  SELECT DISTINCT l.processed_dttm, flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, cancelled_flg,
    origin_code IN (SELECT iata_code FROM dim WHERE iata_code IS NOT NULL) AS known
  FROM landed l WHERE l.processed_dttm NOT IN (SELECT processed_dttm FROM rejected)
)
SELECT l.processed_dttm, l.landed_rows, l.processed_dttm NOT IN (SELECT processed_dttm FROM rejected) AS accepted,
  count(k.flight_dt) AS staged_keys,
  count(*) FILTER (WHERE k.cancelled_flg = 0 AND k.known) AS to_completed,
  count(*) FILTER (WHERE k.cancelled_flg = 1 AND k.known) AS to_cancelled,
  count(*) FILTER (WHERE k.cancelled_flg IN (0, 1) AND NOT k.known) AS unknown_origin,
  count(*) FILTER (WHERE k.flight_dt IS NOT NULL AND (k.cancelled_flg IS NULL OR k.cancelled_flg NOT IN (0, 1))) AS other_flag
FROM loads l LEFT JOIN keyed k USING (processed_dttm)
GROUP BY l.processed_dttm, l.landed_rows
"""

LOCAL_TIME_ANOMALIES_SQL = WAREHOUSE_SQL + """
SELECT flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, origin_code, time_zone, wall AS wall_time,
  timezone(time_zone, wall) AT TIME ZONE 'UTC' AS utc_time
FROM (SELECT s.*, d.time_zone, strptime(s.flight_dt || ' ' || s.scheduled_dep_tm, '%m/%d/%Y %H%M') AS wall
      FROM staged s JOIN dim d ON s.origin_code = d.iata_code)
WHERE timezone(time_zone, wall) AT TIME ZONE time_zone <> wall
"""

STATION_FILE_PROFILE_SQL = r"""
SELECT file_name, CAST(delivered_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS delivered_at, count(*) AS total_lines,
  count(*) FILTER (WHERE line_no <= 7) AS skipped_lines,
  count(*) FILTER (WHERE line_no > 7 AND line = '') AS blank_lines,
  count(*) FILTER (WHERE line_no > 7 AND line <> '') AS data_lines,
  min(try_strptime(split_part(replace(line, '"', ''), ';', 1), '%Y-%m-%d %H:%M')) FILTER (WHERE line_no > 7 AND line <> '') AS first_time,
  max(try_strptime(split_part(replace(line, '"', ''), ';', 1), '%Y-%m-%d %H:%M')) FILTER (WHERE line_no > 7 AND line <> '') AS last_time,
  count(*) FILTER (WHERE line_no > 7 AND line <> '' AND suffix(line, chr(13))) AS cr_lines
FROM weather_lines GROUP BY 1, 2
"""

WEATHER_REVISIONS_SQL = WAREHOUSE_SQL + """
SELECT icao_code, local_time, earlier_delivered_at, delivered_at AS later_delivered_at,
  old_temperature, temperature AS new_temperature, old_w_speed, w_speed AS new_w_speed,
  old_max_gws, max_gws AS new_max_gws, old_w_phenomena, w_phenomena AS new_w_phenomena
FROM (SELECT *, lag(delivered_at) OVER w AS earlier_delivered_at, lag(temperature) OVER w AS old_temperature,
        lag(w_speed) OVER w AS old_w_speed, lag(max_gws) OVER w AS old_max_gws, lag(w_phenomena) OVER w AS old_w_phenomena
      FROM observations WINDOW w AS (PARTITION BY icao_code, local_time ORDER BY delivered_at))
WHERE earlier_delivered_at IS NOT NULL
  AND (temperature IS DISTINCT FROM old_temperature OR w_speed IS DISTINCT FROM old_w_speed
       OR max_gws IS DISTINCT FROM old_max_gws OR w_phenomena IS DISTINCT FROM old_w_phenomena)
"""

LATE_WEATHER_OBSERVATIONS_SQL = WAREHOUSE_SQL + """
, firsts AS (SELECT icao_code, local_time, min(delivered_at) AS first_delivered_at FROM observations GROUP BY 1, 2),
spans AS (SELECT icao_code, delivered_at, max(local_time) AS max_time FROM observations GROUP BY 1, 2)
SELECT f.icao_code, f.local_time, f.first_delivered_at, min(s.delivered_at) AS covered_by_delivered_at
FROM firsts f JOIN spans s
  ON s.icao_code = f.icao_code AND s.delivered_at < f.first_delivered_at AND s.max_time > f.local_time
GROUP BY 1, 2, 3
"""

WEATHER_HISTORY_BATCH_SCOPE_SQL = WAREHOUSE_SQL + """
, per_delivery AS (
  SELECT d.iata_code AS airport_rk, o.w_speed, coalesce(o.max_gws, 0) AS max_gws, o.temperature AS t_deg,
    o.w_phenomena, timezone(d.time_zone, o.local_time) AT TIME ZONE 'UTC' AS valid_from_dttm, o.delivered_at
  FROM observations o JOIN dim d ON o.icao_code = d.icao_code
)
SELECT airport_rk, w_speed, max_gws, t_deg, w_phenomena, valid_from_dttm,
  coalesce(next_from, TIMESTAMP '5999-01-01 00:00:00') AS valid_to_dttm
FROM (SELECT *, lead(valid_from_dttm) OVER (PARTITION BY airport_rk, delivered_at ORDER BY valid_from_dttm) AS next_from
      FROM per_delivery)
QUALIFY row_number() OVER (PARTITION BY airport_rk, valid_from_dttm ORDER BY delivered_at DESC) = 1
"""

STAGE_WEATHER_SQL = WAREHOUSE_SQL + """
SELECT icao_code, local_time, temperature, w_speed, max_gws, w_phenomena FROM stage_weather
"""

LAND_WEATHER_STATIONS_SQL = WAREHOUSE_SQL + """
SELECT icao_code, local_time, temperature, w_speed, max_gws, w_phenomena FROM observations
WHERE (icao_code, delivered_at) IN (SELECT icao_code, max(delivered_at) FROM observations GROUP BY 1)
"""

LAND_FLIGHT_MONTH_SQL = """
SELECT * REPLACE (CAST(processed_dttm AT TIME ZONE 'UTC' AS TIMESTAMP) AS processed_dttm)
FROM flight_records
WHERE processed_dttm = (SELECT min(processed_dttm) FROM flight_records
                        WHERE processed_dttm >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
                          AND processed_dttm < TIMESTAMPTZ '2024-05-01 00:00:00+00')
"""

LOADS_SQL = {
    "late_aircraft_chains": LATE_AIRCRAFT_CHAINS_SQL,
    "top_delayed_routes": TOP_DELAYED_ROUTES_SQL,
    "flight_revision_log": FLIGHT_REVISION_LOG_SQL,
    "flight_load_reconciliation": FLIGHT_LOAD_RECONCILIATION_SQL,
    "local_time_anomalies": LOCAL_TIME_ANOMALIES_SQL,
    "station_file_profile": STATION_FILE_PROFILE_SQL,
    "weather_revisions": WEATHER_REVISIONS_SQL,
    "late_weather_observations": LATE_WEATHER_OBSERVATIONS_SQL,
    "land_flight_month": LAND_FLIGHT_MONTH_SQL,
}

# Statements whose query also returns a run stamp (left open by definition);
# tests compare every other column.
STAMPED_SQL = {
    "weather_history_batch_scope": WEATHER_HISTORY_BATCH_SCOPE_SQL,
    "stage_weather": STAGE_WEATHER_SQL,
    "land_weather_stations": LAND_WEATHER_STATIONS_SQL,
}

# Final states of the streaming jobs, stated over the whole input.
STREAM_FLIGHT_LANDING_SQL = """
SELECT * REPLACE (CAST(processed_dttm AT TIME ZONE 'UTC' AS TIMESTAMP) AS processed_dttm) FROM flight_records
"""

STREAM_STAGE_FLIGHTS_SQL = WAREHOUSE_SQL + """
SELECT flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, origin_code, dest_code, tail_num,
  CAST(round_even(cancelled_flg, 0) AS INTEGER) AS cancelled_flg, cancellation_code,
  CAST(round_even(dep_delay_min, 0) AS INTEGER) AS dep_delay_min,
  CAST(round_even(arr_delay_min, 0) AS INTEGER) AS arr_delay_min,
  CAST(round_even(distance, 0) AS INTEGER) AS distance, stage_end AS processed_dttm
FROM staged
"""

STREAM_DAILY_CANCELLATION_COUNTS_SQL = WAREHOUSE_SQL + """
SELECT origin_code, flight_dt,
  count(*) FILTER (WHERE round_even(cancelled_flg, 0) = 0) AS operated,
  count(*) FILTER (WHERE round_even(cancelled_flg, 0) = 1) AS cancelled,
  count(*) FILTER (WHERE cancelled_flg IS NULL OR round_even(cancelled_flg, 0) NOT IN (0, 1)) AS other
FROM staged GROUP BY 1, 2
"""

STREAMING_LANDING_LAG_SQL = WAREHOUSE_SQL + """
SELECT year, month, count(*) AS rows, count(DISTINCT processed_dttm) AS loads,
  min(processed_dttm) AS first_landed, max(processed_dttm) AS last_landed,
  count(*) FILTER (WHERE processed_dttm > first_load) AS late_rows
FROM (SELECT *, min(processed_dttm) OVER (PARTITION BY year, month) AS first_load FROM landed)
GROUP BY 1, 2
"""

STREAM_WEATHER_ALERTS_SQL = WAREHOUSE_SQL + """
SELECT icao_code, local_time, w_speed, max_gws, w_phenomena FROM stage_weather
WHERE coalesce(w_speed >= 15 OR max_gws >= 20, false)
"""

STREAM_CANCELLED_WITH_WEATHER_SQL = WAREHOUSE_SQL + """
SELECT carrier_flight_num, sched_dttm_local, origin_airport_dk, cancellation_code, w_speed, max_gws, t_deg,
  w_phenomena, weather_valid_from
FROM cancelled_with_weather
"""

STREAMS_SQL = {
}

STAGE_FLIGHTS_SQL = WAREHOUSE_SQL + """
SELECT year, month, flight_dt, carrier_code, tail_num, carrier_flight_num, origin_code, origin_city_name, dest_code,
  dest_city_name, scheduled_dep_tm, actual_dep_tm,
  CAST(round_even(dep_delay_min, 0) AS INTEGER) AS dep_delay_min,
  CAST(round_even(dep_delay_group_num, 0) AS INTEGER) AS dep_delay_group_num,
  wheels_off_tm, wheels_on_tm, scheduled_arr_tm, actual_arr_tm,
  CAST(round_even(arr_delay_min, 0) AS INTEGER) AS arr_delay_min,
  CAST(round_even(arr_delay_group_num, 0) AS INTEGER) AS arr_delay_group_num,
  CAST(round_even(cancelled_flg, 0) AS INTEGER) AS cancelled_flg, cancellation_code,
  CAST(round_even(flights_cnt, 0) AS INTEGER) AS flights_cnt,
  CAST(round_even(distance, 0) AS INTEGER) AS distance,
  CAST(round_even(distance_group_num, 0) AS INTEGER) AS distance_group_num,
  CAST(round_even(carrier_delay_min, 0) AS INTEGER) AS carrier_delay_min,
  CAST(round_even(weather_delay_min, 0) AS INTEGER) AS weather_delay_min,
  CAST(round_even(nas_delay_min, 0) AS INTEGER) AS nas_delay_min,
  CAST(round_even(security_delay_min, 0) AS INTEGER) AS security_delay_min,
  CAST(round_even(late_aircraft_delay_min, 0) AS INTEGER) AS late_aircraft_delay_min,
  stage_end AS processed_dttm
FROM staged
"""

REPLAY_FLIGHT_INTERVALS_SQL = WAREHOUSE_SQL + "SELECT * FROM completed"

COMPLETED_FLIGHTS_AS_WRITTEN_SQL = WAREHOUSE_SQL + """
, shifted AS (
  SELECT v.*, timezone('UTC', strptime(v.flight_dt || ' ' || v.scheduled_dep_tm, '%m/%d/%Y %H%M'))
    AT TIME ZONE d.time_zone AS departure_as_written
  FROM versions v JOIN dim d ON v.origin_code = d.iata_code
)
SELECT carrier_flight_num, departure_as_written AS flight_dttm_local, origin_code AS origin_airport_dk,
  dest_code AS dest_airport_dk, carrier_code, tail_num, CAST(round_even(distance, 0) AS DOUBLE) AS distance_m,
  CAST(round_even(carrier_delay_min, 0) + round_even(weather_delay_min, 0) + round_even(nas_delay_min, 0)
    + round_even(security_delay_min, 0) + round_even(late_aircraft_delay_min, 0) AS INTEGER) AS dep_delay_min,
  concat(
    CASE WHEN round_even(carrier_delay_min, 0) > 0 THEN 'Carrier ' ELSE '' END,
    CASE WHEN round_even(weather_delay_min, 0) > 0 THEN 'Weather ' ELSE '' END,
    CASE WHEN round_even(nas_delay_min, 0) > 0 THEN 'NAS ' ELSE '' END,
    CASE WHEN round_even(security_delay_min, 0) > 0 THEN 'Security ' ELSE '' END,
    CASE WHEN round_even(late_aircraft_delay_min, 0) > 0 THEN 'Late_aircraft' ELSE '' END) AS delay_reasons_code,
  stage_end + INTERVAL 5 MINUTE AS processed_dttm
FROM shifted WHERE round_even(cancelled_flg, 0) = 0
QUALIFY row_number() OVER (
  PARTITION BY carrier_flight_num, departure_as_written, origin_code, carrier_code ORDER BY stage_end DESC) = 1
"""

REFRESH_MARTS_SQL = WAREHOUSE_SQL + """
SELECT 'cancelled_base' AS mart, count(*) AS rows_written FROM base
UNION ALL
SELECT 'cancelled_with_weather', count(*) FROM cancelled_with_weather
"""

EXPORT_CLEAN_STATION_FILES_SQL = r"""
WITH latest AS (
  SELECT * FROM weather_lines
  WHERE (file_name, delivered_at) IN (SELECT file_name, max(delivered_at) FROM weather_lines GROUP BY 1)
    AND line_no > 7 AND line <> ''
),
split AS (
  SELECT regexp_extract(file_name, '^(.*)_weather\.csv$', 1) AS icao_code, file_name, line_no,
    string_split(replace(line, '"', ''), ';') AS f
  FROM latest
)
SELECT icao_code, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INTEGER) AS line_no,
  concat_ws(';', icao_code, coalesce(f[1], ''), coalesce(f[2], ''), coalesce(f[7], ''), coalesce(f[8], ''),
    coalesce(f[9], '')) AS clean_line
FROM split
"""

AIRPORT_WIDTH_VIOLATIONS_SQL = WAREHOUSE_SQL + """
, cols AS (
  SELECT icao_code AS airport_rk, c.column_name, c.v, c.width_limit
  FROM dim, (VALUES
    ('airport_rk', 10), ('icao_code', 10), ('iata_code', 10), ('airport_type_code', 30), ('airport_nm', 100),
    ('country_iso_code', 10), ('region_iso_code', 100), ('region_nm', 100), ('city_nm', 100),
    ('city_code', 10), ('time_zone', 100)) AS w(column_name, width_limit),
  LATERAL (SELECT w.column_name, w.width_limit, CASE w.column_name
      WHEN 'airport_rk' THEN icao_code WHEN 'icao_code' THEN icao_code WHEN 'iata_code' THEN iata_code
      WHEN 'airport_type_code' THEN type WHEN 'airport_nm' THEN name WHEN 'country_iso_code' THEN iso_country
      WHEN 'region_iso_code' THEN iso_region WHEN 'region_nm' THEN region_name WHEN 'city_nm' THEN city_name
      WHEN 'city_code' THEN city_code ELSE time_zone END AS v) AS c
)
SELECT airport_rk, column_name, CAST(length(v) AS INTEGER) AS value_length, width_limit
FROM cols WHERE length(v) > width_limit
"""

WEATHER_MALFORMED_LINES_SQL = r"""
WITH l AS (
  SELECT file_name, CAST(delivered_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS delivered_at, line_no, line,
    string_split(replace(line, '"', ''), ';') AS f
  FROM weather_lines WHERE line_no > 7 AND line <> ''
),
p AS (
  SELECT *, try_strptime(f[1], '%Y-%m-%d %H:%M') AS ts,
    CASE
      WHEN len(f) < 9 THEN 'short'
      WHEN try_strptime(f[1], '%Y-%m-%d %H:%M') IS NULL THEN 'bad_time'
      WHEN NOT (f[2] = '' OR regexp_full_match(f[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
        OR NOT (f[7] = '' OR regexp_full_match(f[7], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
        OR NOT (f[8] = '' OR regexp_full_match(f[8], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) THEN 'bad_number'
    END AS problem
  FROM l
),
q AS (
  SELECT *, coalesce(problem, CASE WHEN ts IS NOT NULL AND row_number() OVER (
      PARTITION BY file_name, delivered_at, ts ORDER BY line_no) > 1 THEN 'repeated_time' END) AS final_problem
  FROM p
)
SELECT file_name, delivered_at, line_no, line, final_problem AS problem FROM q WHERE final_problem IS NOT NULL
"""

LOADS_SQL.update(
    {
        "stage_flights": STAGE_FLIGHTS_SQL,
        "replay_flight_intervals": REPLAY_FLIGHT_INTERVALS_SQL,
        "completed_flights_as_written": COMPLETED_FLIGHTS_AS_WRITTEN_SQL,
        "refresh_marts": REFRESH_MARTS_SQL,
        "export_clean_station_files": EXPORT_CLEAN_STATION_FILES_SQL,
        "airport_width_violations": AIRPORT_WIDTH_VIOLATIONS_SQL,
        "weather_malformed_lines": WEATHER_MALFORMED_LINES_SQL,
    }
)

HUB_REACHABILITY_SQL = WAREHOUSE_SQL + """
, edges AS (SELECT DISTINCT origin_code AS s, dest_code AS d FROM staged WHERE round_even(cancelled_flg, 0) = 0),
hub AS (SELECT origin_code FROM staged GROUP BY 1 ORDER BY count(*) DESC, origin_code LIMIT 1),
bound AS (SELECT count(*) AS n FROM (SELECT s FROM edges UNION SELECT d FROM edges)),
bfs AS (
  WITH RECURSIVE walk(node, legs) AS (
    SELECT origin_code, 0 FROM hub
    UNION
    SELECT e.d, w.legs + 1 FROM walk w JOIN edges e ON e.s = w.node WHERE w.legs < (SELECT n FROM bound)
  )
  SELECT node, min(legs) AS legs FROM walk GROUP BY 1
)
SELECT node AS airport_code, CAST(legs AS INTEGER) AS legs FROM bfs
"""

ROUTE_NETWORK_COMPONENTS_SQL = WAREHOUSE_SQL + """
, pairs AS (SELECT DISTINCT origin_code AS s, dest_code AS d FROM staged WHERE round_even(cancelled_flg, 0) = 0),
und AS (SELECT s, d FROM pairs UNION SELECT d, s FROM pairs),
reach AS (
  WITH RECURSIVE r(a, b) AS (
    SELECT s, s FROM und
    UNION
    SELECT r.a, u.d FROM r JOIN und u ON u.s = r.b
  )
  SELECT * FROM r
)
SELECT a AS airport_code, min(b) AS component, count(DISTINCT b) AS component_size FROM reach GROUP BY 1
"""

LOADS_SQL.update({"hub_reachability": HUB_REACHABILITY_SQL, "route_network_components": ROUTE_NETWORK_COMPONENTS_SQL})

BUILD_AIRPORT_DIMENSION_SQL = WAREHOUSE_SQL + """
SELECT icao_code AS airport_rk, icao_code, iata_code, type AS airport_type_code, name AS airport_nm,
  CAST(elevation_ft AS DOUBLE) AS elevation_ft, iso_country AS country_iso_code, iso_region AS region_iso_code,
  region_name AS region_nm, city_name AS city_nm, city_code, time_zone
FROM dim
"""

LAND_AIRPORT_DIRECTORY_SQL = "SELECT * FROM airport_directory"

STAMPED_SQL.update(
    {"build_airport_dimension": BUILD_AIRPORT_DIMENSION_SQL, "land_airport_directory": LAND_AIRPORT_DIRECTORY_SQL}
)
