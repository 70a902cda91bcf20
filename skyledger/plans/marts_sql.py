"""DuckDB statements stating what the facts, the weather history and the marts return.

They run over views named like the raw inputs and are used by the test suite
as an independent statement of the warehouse rules: the airport dimension
(one row per ICAO code, first by name), staged flight versions per load
interval, the facts as the latest version per fact key, weather staging
(latest delivery per observation), validity intervals per airport in UTC and
the interval match of each cancellation.
"""

WAREHOUSE_SQL = r"""
WITH dim AS (
  SELECT * FROM airport_directory
  WHERE icao_code IS NOT NULL AND icao_code <> ''
  QUALIFY row_number() OVER (
    PARTITION BY icao_code
    ORDER BY name, iata_code NULLS LAST, type NULLS LAST, elevation_ft NULLS LAST,
      iso_country NULLS LAST, iso_region NULLS LAST, region_name NULLS LAST,
      city_name NULLS LAST, city_code NULLS LAST, time_zone NULLS LAST) = 1
),
landed AS (
  SELECT * REPLACE (CAST(processed_dttm AT TIME ZONE 'UTC' AS TIMESTAMP) AS processed_dttm)
  FROM flight_records
),
load_keys AS (
  SELECT processed_dttm, flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, count(*) AS n
  FROM (SELECT DISTINCT * FROM landed) GROUP BY ALL
),
rejected AS (SELECT DISTINCT processed_dttm FROM load_keys WHERE n > 1),
versions AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, processed_dttm) + INTERVAL 5 MINUTE AS stage_end
  FROM landed
  WHERE processed_dttm NOT IN (SELECT processed_dttm FROM rejected)
  QUALIFY row_number() OVER (
    PARTITION BY flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num,
      time_bucket(INTERVAL 5 MINUTE, processed_dttm)
    ORDER BY processed_dttm DESC) = 1
),
departures AS (
  SELECT v.*, d.time_zone AS zone,
    timezone(d.time_zone, strptime(v.flight_dt || ' ' || v.scheduled_dep_tm, '%m/%d/%Y %H%M'))
      AT TIME ZONE 'UTC' AS departure
  FROM versions v JOIN dim d ON v.origin_code = d.iata_code
),
completed AS (
  SELECT carrier_flight_num, departure AS flight_dttm_local, origin_code AS origin_airport_dk,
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
  FROM departures WHERE round_even(cancelled_flg, 0) = 0
  QUALIFY row_number() OVER (
    PARTITION BY carrier_flight_num, departure, origin_code, carrier_code ORDER BY stage_end DESC) = 1
),
cancelled AS (
  SELECT carrier_flight_num, departure AS sched_dttm_local, origin_code AS origin_airport_dk,
    dest_code AS dest_airport_dk, carrier_code, cancellation_code, stage_end + INTERVAL 5 MINUTE AS processed_dttm
  FROM departures WHERE round_even(cancelled_flg, 0) = 1
  QUALIFY row_number() OVER (
    PARTITION BY carrier_flight_num, departure, origin_code ORDER BY stage_end DESC) = 1
),
lines AS (
  SELECT file_name, CAST(delivered_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS delivered_at,
    string_split(replace(line, '"', ''), ';') AS f
  FROM weather_lines WHERE line_no > 7 AND line <> ''
),
observations AS (
  SELECT regexp_extract(file_name, '^(.*)_weather\.csv$', 1) AS icao_code, delivered_at,
    strptime(f[1], '%Y-%m-%d %H:%M') AS local_time,
    CAST(nullif(f[2], '') AS DOUBLE) AS temperature, CAST(nullif(f[7], '') AS DOUBLE) AS w_speed,
    CAST(nullif(f[8], '') AS DOUBLE) AS max_gws, nullif(f[9], '') AS w_phenomena
  FROM lines
),
stage_weather AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY icao_code, local_time ORDER BY delivered_at DESC) = 1
),
history_points AS (
  SELECT d.iata_code AS airport_rk, s.w_speed, coalesce(s.max_gws, 0) AS max_gws, s.temperature AS t_deg,
    s.w_phenomena, timezone(d.time_zone, s.local_time) AT TIME ZONE 'UTC' AS valid_from_dttm
  FROM stage_weather s JOIN dim d ON s.icao_code = d.icao_code
),
history AS (
  SELECT *, coalesce(lead(valid_from_dttm) OVER (PARTITION BY airport_rk ORDER BY valid_from_dttm),
    TIMESTAMP '5999-01-01 00:00:00') AS valid_to_dttm
  FROM history_points
),
base AS (
  SELECT c.carrier_flight_num, c.sched_dttm_local, c.origin_airport_dk, c.dest_airport_dk, c.carrier_code,
    c.cancellation_code,
    CASE c.cancellation_code WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather' WHEN 'C' THEN 'technical'
      WHEN 'D' THEN 'other' END AS reason,
    d.name AS origin_airport_nm, d.city_name AS origin_city_nm, d.iso_region AS origin_region_iso_code,
    d.time_zone AS origin_time_zone
  FROM cancelled c JOIN dim d ON c.origin_airport_dk = d.iata_code
),
completed_with_weather AS (
  SELECT c.carrier_flight_num, c.flight_dttm_local, c.origin_airport_dk, c.carrier_code, c.dep_delay_min,
    c.delay_reasons_code, h.w_speed, h.max_gws, h.t_deg, h.w_phenomena, h.valid_from_dttm AS weather_valid_from
  FROM completed c LEFT JOIN history h
    ON h.airport_rk = c.origin_airport_dk AND h.valid_from_dttm <= c.flight_dttm_local
   AND c.flight_dttm_local < h.valid_to_dttm
),
staged AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (
    PARTITION BY flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num ORDER BY stage_end DESC) = 1
),
cancelled_with_weather AS (
  SELECT b.carrier_flight_num, b.sched_dttm_local, b.origin_airport_dk, b.dest_airport_dk, b.carrier_code,
    b.cancellation_code, b.reason, b.origin_airport_nm, h.w_speed, h.max_gws, h.t_deg, h.w_phenomena,
    h.valid_from_dttm AS weather_valid_from
  FROM base b LEFT JOIN history h
    ON h.airport_rk = b.origin_airport_dk AND h.valid_from_dttm <= b.sched_dttm_local
   AND b.sched_dttm_local < h.valid_to_dttm
)
"""

CANCELLATION_WEATHER_SUMMARY_SQL = WAREHOUSE_SQL + """
SELECT origin_airport_dk, cancellation_code, count(*) AS cancelled_flights,
  count(weather_valid_from) AS with_weather, avg(w_speed) AS avg_w_speed, max(max_gws) AS max_gust,
  avg(t_deg) AS avg_t_deg,
  count(*) FILTER (WHERE w_phenomena IS NOT NULL AND trim(w_phenomena) <> '') AS with_phenomena
FROM cancelled_with_weather GROUP BY ALL
"""

CANCELLED_WITH_WEATHER_SQL = WAREHOUSE_SQL + "SELECT * FROM cancelled_with_weather"

CANCELLED_BASE_SQL = WAREHOUSE_SQL + "SELECT * FROM base"

BUILD_COMPLETED_FLIGHTS_SQL = WAREHOUSE_SQL + "SELECT * FROM completed"

BUILD_CANCELLED_FLIGHTS_SQL = WAREHOUSE_SQL + "SELECT * FROM cancelled"

BUILD_WEATHER_HISTORY_SQL = WAREHOUSE_SQL + """
SELECT airport_rk, w_speed, max_gws, t_deg, w_phenomena, valid_from_dttm, valid_to_dttm FROM history
"""

WEATHER_DELAY_SUMMARY_SQL = WAREHOUSE_SQL + """
SELECT origin_airport_dk, count(*) AS all_flights,
  count(*) FILTER (WHERE contains(delay_reasons_code, 'Weather')) AS weather_delayed,
  CAST(coalesce(sum(dep_delay_min) FILTER (WHERE contains(delay_reasons_code, 'Weather')), 0) AS BIGINT)
    AS weather_delay_min,
  avg(dep_delay_min) FILTER (WHERE contains(delay_reasons_code, 'Weather')) AS avg_weather_delay_min,
  (count(*) FILTER (WHERE contains(delay_reasons_code, 'Weather'))) / count(*) AS weather_share
FROM completed GROUP BY 1
"""

COMPLETED_WITH_DEPARTURE_WEATHER_SQL = WAREHOUSE_SQL + "SELECT * FROM completed_with_weather"

WIND_BAND_CANCELLATION_RATE_SQL = WAREHOUSE_SQL + """
SELECT CAST(5 * floor(w_speed / 5) AS DOUBLE) AS wind_band, count(*) AS departures,
  CAST(sum(c) AS BIGINT) AS cancelled, sum(c) / count(*) AS cancel_rate
FROM (SELECT w_speed, 0 AS c FROM completed_with_weather
      UNION ALL SELECT w_speed, 1 AS c FROM cancelled_with_weather)
GROUP BY 1
"""

CANCELLATIONS_BY_PHENOMENON_SQL = WAREHOUSE_SQL + r"""
SELECT CASE WHEN p IS NULL OR p = '' THEN 'none' ELSE p END AS phenomenon, cancellation_code,
  count(*) AS cancelled_flights
FROM (SELECT trim(regexp_replace(lower(w_phenomena), '\s+', ' ', 'g')) AS p, cancellation_code
      FROM cancelled_with_weather)
GROUP BY 1, 2
"""

FREEZING_WEATHER_DELAYS_SQL = WAREHOUSE_SQL + """
SELECT origin_airport_dk, count(*) FILTER (WHERE w) AS wintry_flights, count(*) FILTER (WHERE NOT w) AS other_flights,
  avg(dep_delay_min) FILTER (WHERE w) AS avg_wintry_delay, avg(dep_delay_min) FILTER (WHERE NOT w) AS avg_other_delay
FROM (SELECT origin_airport_dk, dep_delay_min,
        coalesce(contains(lower(w_phenomena), 'snow') OR contains(lower(w_phenomena), 'freezing'), false) AS w
      FROM completed_with_weather)
GROUP BY 1
"""

WEATHER_COVERAGE_SQL = WAREHOUSE_SQL + """
SELECT origin_airport_dk, CAST(sum(c) AS BIGINT) AS completed, CAST(sum(cm) AS BIGINT) AS completed_matched,
  CAST(sum(x) AS BIGINT) AS cancelled, CAST(sum(xm) AS BIGINT) AS cancelled_matched,
  origin_airport_dk IN (SELECT airport_rk FROM history) AS has_station
FROM (SELECT origin_airport_dk, 1 AS c, CAST(weather_valid_from IS NOT NULL AS INT) AS cm, 0 AS x, 0 AS xm
      FROM completed_with_weather
      UNION ALL
      SELECT origin_airport_dk, 0, 0, 1, CAST(weather_valid_from IS NOT NULL AS INT) FROM cancelled_with_weather)
GROUP BY 1
"""

STORM_DAY_CANCELLATION_LIFT_SQL = WAREHOUSE_SQL + """
, storm AS (SELECT DISTINCT airport_rk AS origin_airport_dk, CAST(valid_from_dttm AS DATE) AS day
            FROM history WHERE max_gws >= 15),
deps AS (SELECT origin_airport_dk, CAST(flight_dttm_local AS DATE) AS day, 0 AS c FROM completed
         UNION ALL SELECT origin_airport_dk, CAST(sched_dttm_local AS DATE), 1 FROM cancelled),
flagged AS (SELECT d.*, s.day IS NOT NULL AS st FROM deps d LEFT JOIN storm s USING (origin_airport_dk, day))
SELECT origin_airport_dk,
  (SELECT count(*) FROM storm s WHERE s.origin_airport_dk = f.origin_airport_dk) AS storm_days,
  count(*) FILTER (WHERE st) AS storm_departures, CAST(coalesce(sum(c) FILTER (WHERE st), 0) AS BIGINT) AS storm_cancelled,
  count(*) FILTER (WHERE NOT st) AS other_departures, CAST(coalesce(sum(c) FILTER (WHERE NOT st), 0) AS BIGINT) AS other_cancelled,
  CASE WHEN count(*) FILTER (WHERE st) > 0 THEN sum(c) FILTER (WHERE st) / count(*) FILTER (WHERE st) END AS storm_rate,
  CASE WHEN count(*) FILTER (WHERE NOT st) > 0 THEN sum(c) FILTER (WHERE NOT st) / count(*) FILTER (WHERE NOT st) END AS other_rate
FROM flagged f GROUP BY 1
"""

COMPLETED_THEN_CANCELLED_SQL = WAREHOUSE_SQL + """
SELECT c.carrier_flight_num, c.origin_airport_dk, c.carrier_code, c.flight_dttm_local, x.cancellation_code,
  c.processed_dttm AS completed_processed_dttm, x.processed_dttm AS cancelled_processed_dttm,
  CASE WHEN x.processed_dttm > c.processed_dttm THEN 'cancelled'
       WHEN x.processed_dttm < c.processed_dttm THEN 'completed' ELSE 'same' END AS later_status
FROM completed c JOIN cancelled x
  ON c.carrier_flight_num = x.carrier_flight_num AND c.origin_airport_dk = x.origin_airport_dk
 AND c.carrier_code = x.carrier_code AND c.flight_dttm_local = x.sched_dttm_local
"""

UNKNOWN_ORIGIN_CODES_SQL = WAREHOUSE_SQL + """
SELECT origin_code, count(*) AS staged_flights, count(*) FILTER (WHERE round_even(cancelled_flg, 0) = 1) AS cancelled,
  min(CAST(strptime(flight_dt, '%m/%d/%Y') AS DATE)) AS first_flight_date,
  max(CAST(strptime(flight_dt, '%m/%d/%Y') AS DATE)) AS last_flight_date
FROM staged WHERE origin_code NOT IN (SELECT iata_code FROM dim WHERE iata_code IS NOT NULL)
GROUP BY 1
"""

STATION_DAILY_WEATHER_SQL = WAREHOUSE_SQL + """
SELECT icao_code, CAST(local_time AS DATE) AS local_date, count(*) AS observations,
  min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp,
  max(w_speed) AS max_wind, max(max_gws) AS max_gust,
  count(*) FILTER (WHERE w_phenomena IS NOT NULL AND trim(w_phenomena) <> '') AS phenomena_obs
FROM stage_weather GROUP BY 1, 2
"""

PHENOMENA_FREQUENCY_SQL = WAREHOUSE_SQL + r"""
SELECT icao_code, year(local_time) AS year, month(local_time) AS month, p AS phenomenon, count(*) AS observations
FROM (SELECT *, trim(regexp_replace(lower(w_phenomena), '\s+', ' ', 'g')) AS p FROM stage_weather)
WHERE p IS NOT NULL AND p <> '' GROUP BY 1, 2, 3, 4
"""

WEATHER_OBSERVATION_GAPS_SQL = WAREHOUSE_SQL + """
SELECT airport_rk, valid_from_dttm, valid_to_dttm,
  (epoch_us(valid_to_dttm) - epoch_us(valid_from_dttm)) / 3600000000.0 AS gap_hours_found
FROM history
WHERE valid_to_dttm <> TIMESTAMP '5999-01-01 00:00:00'
  AND (epoch_us(valid_to_dttm) - epoch_us(valid_from_dttm)) / 3600000000.0 > 24
"""

TEMPERATURE_JUMPS_SQL = WAREHOUSE_SQL + """
SELECT airport_rk, valid_from_dttm, prev_valid_from_dttm, prev_t_deg, t_deg, t_deg - prev_t_deg AS delta
FROM (SELECT airport_rk, valid_from_dttm, t_deg,
        lag(valid_from_dttm) OVER (PARTITION BY airport_rk ORDER BY valid_from_dttm) AS prev_valid_from_dttm,
        lag(t_deg) OVER (PARTITION BY airport_rk ORDER BY valid_from_dttm) AS prev_t_deg
      FROM history)
WHERE t_deg IS NOT NULL AND prev_t_deg IS NOT NULL
  AND valid_from_dttm - prev_valid_from_dttm <= INTERVAL 3 HOUR AND abs(t_deg - prev_t_deg) >= 10
"""

WIND_EPISODES_SQL = WAREHOUSE_SQL + """
SELECT airport_rk, min(valid_from_dttm) AS episode_start, max(valid_to_dttm) AS episode_end,
  count(*) AS observations, max(w_speed) AS peak_wind, max(max_gws) AS peak_gust
FROM (SELECT *, rn - row_number() OVER (PARTITION BY airport_rk ORDER BY valid_from_dttm) AS run
      FROM (SELECT *, row_number() OVER (PARTITION BY airport_rk ORDER BY valid_from_dttm) AS rn,
              coalesce(w_speed >= 10 OR max_gws >= 15, false) AS windy
            FROM history)
      WHERE windy)
GROUP BY airport_rk, run
"""

HOURLY_WEATHER_GRID_SQL = WAREHOUSE_SQL + """
, spans AS (SELECT airport_rk, min(valid_from_dttm) AS f, max(valid_from_dttm) AS l FROM history GROUP BY 1),
hours AS (SELECT airport_rk, unnest(generate_series(
            CASE WHEN date_trunc('hour', f) < f THEN date_trunc('hour', f) + INTERVAL 1 HOUR ELSE f END,
            date_trunc('hour', l), INTERVAL 1 HOUR)) AS hour_utc FROM spans)
SELECT h.airport_rk, h.hour_utc, w.w_speed, w.max_gws, w.t_deg, w.w_phenomena, w.valid_from_dttm AS observed_at,
  CAST((epoch_us(h.hour_utc) - epoch_us(w.valid_from_dttm)) // 60000000 AS BIGINT) AS age_minutes
FROM hours h LEFT JOIN history w
  ON w.airport_rk = h.airport_rk AND w.valid_from_dttm <= h.hour_utc AND h.hour_utc < w.valid_to_dttm
"""

MARTS_SQL = {
    "cancellation_weather_summary": CANCELLATION_WEATHER_SUMMARY_SQL,
    "cancelled_with_weather": CANCELLED_WITH_WEATHER_SQL,
    "cancelled_base": CANCELLED_BASE_SQL,
    "build_completed_flights": BUILD_COMPLETED_FLIGHTS_SQL,
    "build_cancelled_flights": BUILD_CANCELLED_FLIGHTS_SQL,
    "build_weather_history": BUILD_WEATHER_HISTORY_SQL,
    "weather_delay_summary": WEATHER_DELAY_SUMMARY_SQL,
    "completed_with_departure_weather": COMPLETED_WITH_DEPARTURE_WEATHER_SQL,
    "wind_band_cancellation_rate": WIND_BAND_CANCELLATION_RATE_SQL,
    "cancellations_by_phenomenon": CANCELLATIONS_BY_PHENOMENON_SQL,
    "freezing_weather_delays": FREEZING_WEATHER_DELAYS_SQL,
    "weather_coverage": WEATHER_COVERAGE_SQL,
    "storm_day_cancellation_lift": STORM_DAY_CANCELLATION_LIFT_SQL,
    "completed_then_cancelled": COMPLETED_THEN_CANCELLED_SQL,
    "unknown_origin_codes": UNKNOWN_ORIGIN_CODES_SQL,
    "station_daily_weather": STATION_DAILY_WEATHER_SQL,
    "phenomena_frequency": PHENOMENA_FREQUENCY_SQL,
    "weather_observation_gaps": WEATHER_OBSERVATION_GAPS_SQL,
    "temperature_jumps": TEMPERATURE_JUMPS_SQL,
    "wind_episodes": WIND_EPISODES_SQL,
    "hourly_weather_grid": HOURLY_WEATHER_GRID_SQL,
}
