-- Six-step pm25 samples from the pivoted hourly history, chronological split.
WITH hp AS (
WITH usable AS (
  SELECT location_id AS station_id,
    CAST(strptime(datetimeUtc, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC' AS measured_at,
    CASE parameter WHEN 'pm1' THEN 'pm1' WHEN 'pm10' THEN 'pm10' WHEN 'pm25' THEN 'pm25'
      WHEN 'relativehumidity' THEN 'rh' WHEN 'temperature' THEN 'temperature'
      WHEN 'um003' THEN 'pm003' WHEN 'pm003' THEN 'pm003' END AS col,
    value
  FROM history_export
  WHERE regexp_full_match(datetimeUtc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND value IS NOT NULL
)
SELECT station_id, measured_at,
  avg(CASE WHEN col = 'pm1' THEN value END) AS pm1,
  avg(CASE WHEN col = 'pm10' THEN value END) AS pm10,
  avg(CASE WHEN col = 'pm25' THEN value END) AS pm25,
  avg(CASE WHEN col = 'rh' THEN value END) AS rh,
  avg(CASE WHEN col = 'temperature' THEN value END) AS temperature,
  avg(CASE WHEN col = 'pm003' THEN value END) AS pm003
FROM usable WHERE col IS NOT NULL AND measured_at IS NOT NULL
GROUP BY 1, 2

), w AS (
  SELECT station_id, measured_at, row_number() OVER o AS i, count(*) OVER (PARTITION BY station_id) AS n,
  lag(pm1, 6) OVER o AS pm1_t_minus_6,
  lag(pm10, 6) OVER o AS pm10_t_minus_6,
  lag(pm25, 6) OVER o AS pm25_t_minus_6,
  lag(rh, 6) OVER o AS rh_t_minus_6,
  lag(temperature, 6) OVER o AS temperature_t_minus_6,
  lag(pm003, 6) OVER o AS pm003_t_minus_6,
  lag(pm1, 5) OVER o AS pm1_t_minus_5,
  lag(pm10, 5) OVER o AS pm10_t_minus_5,
  lag(pm25, 5) OVER o AS pm25_t_minus_5,
  lag(rh, 5) OVER o AS rh_t_minus_5,
  lag(temperature, 5) OVER o AS temperature_t_minus_5,
  lag(pm003, 5) OVER o AS pm003_t_minus_5,
  lag(pm1, 4) OVER o AS pm1_t_minus_4,
  lag(pm10, 4) OVER o AS pm10_t_minus_4,
  lag(pm25, 4) OVER o AS pm25_t_minus_4,
  lag(rh, 4) OVER o AS rh_t_minus_4,
  lag(temperature, 4) OVER o AS temperature_t_minus_4,
  lag(pm003, 4) OVER o AS pm003_t_minus_4,
  lag(pm1, 3) OVER o AS pm1_t_minus_3,
  lag(pm10, 3) OVER o AS pm10_t_minus_3,
  lag(pm25, 3) OVER o AS pm25_t_minus_3,
  lag(rh, 3) OVER o AS rh_t_minus_3,
  lag(temperature, 3) OVER o AS temperature_t_minus_3,
  lag(pm003, 3) OVER o AS pm003_t_minus_3,
  lag(pm1, 2) OVER o AS pm1_t_minus_2,
  lag(pm10, 2) OVER o AS pm10_t_minus_2,
  lag(pm25, 2) OVER o AS pm25_t_minus_2,
  lag(rh, 2) OVER o AS rh_t_minus_2,
  lag(temperature, 2) OVER o AS temperature_t_minus_2,
  lag(pm003, 2) OVER o AS pm003_t_minus_2,
  lag(pm1, 1) OVER o AS pm1_t_minus_1,
  lag(pm10, 1) OVER o AS pm10_t_minus_1,
  lag(pm25, 1) OVER o AS pm25_t_minus_1,
  lag(rh, 1) OVER o AS rh_t_minus_1,
  lag(temperature, 1) OVER o AS temperature_t_minus_1,
  lag(pm003, 1) OVER o AS pm003_t_minus_1,
  pm25 AS pm25_t_plus_1, lead(pm25, 1) OVER o AS pm25_t_plus_2, lead(pm25, 2) OVER o AS pm25_t_plus_3, lead(pm25, 3) OVER o AS pm25_t_plus_4, lead(pm25, 4) OVER o AS pm25_t_plus_5, lead(pm25, 5) OVER o AS pm25_t_plus_6
  FROM hp WINDOW o AS (PARTITION BY station_id ORDER BY measured_at)
), s AS (
  SELECT * FROM w WHERE i >= 7 AND i <= n - 6 AND pm1_t_minus_6 IS NOT NULL AND pm10_t_minus_6 IS NOT NULL AND pm25_t_minus_6 IS NOT NULL AND rh_t_minus_6 IS NOT NULL AND temperature_t_minus_6 IS NOT NULL AND pm003_t_minus_6 IS NOT NULL AND pm1_t_minus_5 IS NOT NULL AND pm10_t_minus_5 IS NOT NULL AND pm25_t_minus_5 IS NOT NULL AND rh_t_minus_5 IS NOT NULL AND temperature_t_minus_5 IS NOT NULL AND pm003_t_minus_5 IS NOT NULL AND pm1_t_minus_4 IS NOT NULL AND pm10_t_minus_4 IS NOT NULL AND pm25_t_minus_4 IS NOT NULL AND rh_t_minus_4 IS NOT NULL AND temperature_t_minus_4 IS NOT NULL AND pm003_t_minus_4 IS NOT NULL AND pm1_t_minus_3 IS NOT NULL AND pm10_t_minus_3 IS NOT NULL AND pm25_t_minus_3 IS NOT NULL AND rh_t_minus_3 IS NOT NULL AND temperature_t_minus_3 IS NOT NULL AND pm003_t_minus_3 IS NOT NULL AND pm1_t_minus_2 IS NOT NULL AND pm10_t_minus_2 IS NOT NULL AND pm25_t_minus_2 IS NOT NULL AND rh_t_minus_2 IS NOT NULL AND temperature_t_minus_2 IS NOT NULL AND pm003_t_minus_2 IS NOT NULL AND pm1_t_minus_1 IS NOT NULL AND pm10_t_minus_1 IS NOT NULL AND pm25_t_minus_1 IS NOT NULL AND rh_t_minus_1 IS NOT NULL AND temperature_t_minus_1 IS NOT NULL AND pm003_t_minus_1 IS NOT NULL
    AND pm25_t_plus_1 IS NOT NULL AND pm25_t_plus_2 IS NOT NULL AND pm25_t_plus_3 IS NOT NULL AND pm25_t_plus_4 IS NOT NULL AND pm25_t_plus_5 IS NOT NULL AND pm25_t_plus_6 IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measured_at) AS rk,
    count(*) OVER (PARTITION BY station_id) AS cnt FROM s
)
SELECT station_id, measured_at, pm1_t_minus_6, pm10_t_minus_6, pm25_t_minus_6, rh_t_minus_6, temperature_t_minus_6, pm003_t_minus_6, pm1_t_minus_5, pm10_t_minus_5, pm25_t_minus_5, rh_t_minus_5, temperature_t_minus_5, pm003_t_minus_5, pm1_t_minus_4, pm10_t_minus_4, pm25_t_minus_4, rh_t_minus_4, temperature_t_minus_4, pm003_t_minus_4, pm1_t_minus_3, pm10_t_minus_3, pm25_t_minus_3, rh_t_minus_3, temperature_t_minus_3, pm003_t_minus_3, pm1_t_minus_2, pm10_t_minus_2, pm25_t_minus_2, rh_t_minus_2, temperature_t_minus_2, pm003_t_minus_2, pm1_t_minus_1, pm10_t_minus_1, pm25_t_minus_1, rh_t_minus_1, temperature_t_minus_1, pm003_t_minus_1, pm25_t_plus_1, pm25_t_plus_2, pm25_t_plus_3, pm25_t_plus_4, pm25_t_plus_5, pm25_t_plus_6,
  rk > cnt - (cnt + 4) // 5 AS is_test
FROM r
