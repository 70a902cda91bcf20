"""DuckDB statements stating what the reports on disruptions and the year-to-date figures return."""

from .marts_sql import WAREHOUSE_SQL

# Wind episodes by the usual numbering of runs: windy observations with equally many calm ones before them.
_EPISODES = """
, marked AS (
  SELECT *, coalesce(w_speed >= 10, false) OR max_gws >= 15 AS windy FROM history
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT windy) OVER (PARTITION BY airport_rk ORDER BY valid_from_dttm) AS run FROM marked
),
episodes AS (
  SELECT airport_rk, min(valid_from_dttm) AS episode_start, max(valid_to_dttm) AS episode_end
  FROM numbered WHERE windy GROUP BY airport_rk, run
),
bounded AS (
  SELECT *, coalesce(lead(episode_start) OVER (PARTITION BY airport_rk ORDER BY episode_start), TIMESTAMP '6000-01-01') AS next_start
  FROM episodes
)
"""

STORM_RECOVERY_SQL = WAREHOUSE_SQL + _EPISODES + """
, flown AS (
  SELECT origin_code, departure, round_even(cancelled_flg, 0) AS flag, round_even(dep_delay_min, 0) AS delay
  FROM departures JOIN (SELECT flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, stage_end FROM staged)
    USING (flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, stage_end)
  WHERE round_even(cancelled_flg, 0) IN (0, 1)
),
matched AS (
  SELECT e.*, f.departure, f.flag, f.delay, f.departure < e.episode_end AS during,
    f.departure >= e.episode_end AND f.departure < e.episode_end + INTERVAL 6 HOUR AS after
  FROM bounded e LEFT JOIN flown f
    ON f.origin_code = e.airport_rk AND f.departure >= e.episode_start AND f.departure < e.next_start
)
SELECT airport_rk, episode_start, episode_end,
  count(*) FILTER (WHERE during) AS departures, count(*) FILTER (WHERE during AND flag = 1) AS cancelled,
  avg(delay) FILTER (WHERE during AND flag = 0) AS avg_dep_delay_min,
  count(*) FILTER (WHERE after) AS departures_after, count(*) FILTER (WHERE after AND flag = 1) AS cancelled_after,
  avg(delay) FILTER (WHERE after AND flag = 0) AS avg_dep_delay_after_min,
  CAST(date_diff('minute', episode_end, min(departure) FILTER (WHERE NOT during AND flag = 0 AND delay < 15)) AS BIGINT) AS minutes_to_on_time
FROM matched GROUP BY airport_rk, episode_start, episode_end
"""

WEATHER_DELAY_BY_CONDITIONS_SQL = WAREHOUSE_SQL + """
, causes AS (
  SELECT carrier_flight_num, departure AS flight_dttm_local, origin_code AS origin_airport_dk, carrier_code,
    round_even(weather_delay_min, 0) AS weather,
    coalesce(round_even(carrier_delay_min, 0), 0) + coalesce(round_even(nas_delay_min, 0), 0)
      + coalesce(round_even(security_delay_min, 0), 0) + coalesce(round_even(late_aircraft_delay_min, 0), 0) AS others
  FROM departures WHERE round_even(cancelled_flg, 0) = 0
  QUALIFY row_number() OVER (PARTITION BY carrier_flight_num, departure, origin_code, carrier_code ORDER BY stage_end DESC) = 1
),
totals AS (
  SELECT origin_airport_dk, 5 * floor(w_speed / 5) AS wind_band,
    w_phenomena IS NOT NULL AND trim(w_phenomena) <> '' AS phenomena, count(*) AS flights,
    count(*) FILTER (WHERE weather > 0) AS weather_delayed,
    CAST(sum(coalesce(weather, 0)) AS BIGINT) AS weather_min, CAST(sum(others) AS BIGINT) AS other_min
  FROM completed_with_weather JOIN causes USING (carrier_flight_num, flight_dttm_local, origin_airport_dk, carrier_code)
  GROUP BY ALL
)
SELECT *, CASE WHEN weather_min + other_min <> 0 THEN weather_min / (weather_min + other_min) END AS weather_share FROM totals
"""

WEATHER_REASON_CHECK_SQL = WAREHOUSE_SQL + """
, zones AS (SELECT iata_code, arg_min(time_zone, icao_code) AS zone FROM dim WHERE iata_code IS NOT NULL GROUP BY iata_code),
times AS (
  SELECT carrier_flight_num, departure AS sched_dttm_local, origin_code AS origin_airport_dk, z.zone AS there,
    CASE WHEN scheduled_arr_tm = '2400' THEN '0000' ELSE scheduled_arr_tm END AS hhmm
  FROM departures LEFT JOIN zones z ON dest_code = z.iata_code WHERE round_even(cancelled_flg, 0) = 1
  QUALIFY row_number() OVER (PARTITION BY carrier_flight_num, departure, origin_code ORDER BY stage_end DESC) = 1
),
walls AS (
  SELECT *, try_strptime(strftime(timezone(there, sched_dttm_local AT TIME ZONE 'UTC'), '%Y-%m-%d ') || hhmm, '%Y-%m-%d %H%M') AS wall FROM times
),
arrivals AS (
  SELECT *, CASE WHEN timezone(there, wall) AT TIME ZONE 'UTC' > sched_dttm_local THEN timezone(there, wall) AT TIME ZONE 'UTC'
    ELSE timezone(there, wall + INTERVAL 1 DAY) AT TIME ZONE 'UTC' END AS arrival_utc
  FROM walls
),
judged AS (
  SELECT c.origin_airport_dk, c.cancellation_code,
    coalesce(c.w_speed >= 10, false) OR coalesce(c.max_gws >= 15, false) OR coalesce(trim(c.w_phenomena) <> '', false) AS here,
    coalesce(h.w_speed >= 10, false) OR coalesce(h.max_gws >= 15, false) OR coalesce(trim(h.w_phenomena) <> '', false) AS there,
    c.weather_valid_from IS NOT NULL AND h.valid_from_dttm IS NOT NULL AS known
  FROM cancelled_with_weather c JOIN arrivals a USING (carrier_flight_num, sched_dttm_local, origin_airport_dk)
  LEFT JOIN history h ON h.airport_rk = c.dest_airport_dk AND h.valid_from_dttm <= a.arrival_utc AND a.arrival_utc < h.valid_to_dttm
)
SELECT origin_airport_dk, cancellation_code, count(*) AS cancelled, count(*) FILTER (WHERE here) AS bad_at_origin,
  count(*) FILTER (WHERE NOT here AND there) AS bad_at_destination_only,
  count(*) FILTER (WHERE NOT here AND NOT there AND known) AS calm,
  count(*) FILTER (WHERE NOT here AND NOT there AND NOT known) AS unclear
FROM judged GROUP BY ALL
"""

# Exact figures; delays holds all arrival delays, in order, that the median is taken from.
YEAR_TO_DATE_SQL = WAREHOUSE_SQL + """
, counted AS (SELECT *, round_even(cancelled_flg, 0) AS flag FROM staged WHERE round_even(cancelled_flg, 0) IN (0, 1)),
months AS (
  SELECT a.origin_code, a.year, m.month
  FROM (SELECT origin_code, year, min(month) AS first FROM counted GROUP BY ALL) a
  JOIN (SELECT DISTINCT year, unnest(range(1, max(month) OVER (PARTITION BY year) + 1)) AS month FROM counted) m
    ON m.year = a.year AND m.month >= a.first
)
SELECT m.origin_code, m.year, m.month, count(*) AS flights, count(*) FILTER (WHERE flag = 1) AS cancelled,
  count(*) FILTER (WHERE flag = 1 AND cancellation_code = 'B') AS weather_cancelled,
  count(DISTINCT tail_num) FILTER (WHERE flag = 0 AND tail_num <> '') AS tails,
  list(round_even(arr_delay_min, 0) ORDER BY arr_delay_min) FILTER (WHERE flag = 0 AND arr_delay_min IS NOT NULL) AS delays
FROM months m JOIN counted c ON c.origin_code = m.origin_code AND c.year = m.year AND c.month <= m.month
GROUP BY ALL
"""
