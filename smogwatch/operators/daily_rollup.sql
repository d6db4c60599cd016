-- Daily means per station of the long readings, with the banded AQI (computed_at left out).
WITH dedup AS (
  SELECT DISTINCT ON (reading_id) * FROM parameter_readings
), mapped AS (
  SELECT station_id, CAST(timezone('UTC', measured_at) AS DATE) AS day, CASE parameter WHEN 'pm1' THEN 'pm1' WHEN 'pm10' THEN 'pm10' WHEN 'pm25' THEN 'pm25' WHEN 'relativehumidity' THEN 'rh' WHEN 'temperature' THEN 'temperature' WHEN 'um003' THEN 'pm003' WHEN 'pm003' THEN 'pm003' END AS col, value FROM dedup
), grouped AS (
  SELECT station_id, day,
    sum(CASE WHEN col = 'pm25' THEN CAST(round(value * 1000000) AS HUGEINT) END) AS s_pm25, count(CASE WHEN col = 'pm25' THEN value END) AS n_pm25,
    sum(CASE WHEN col = 'pm10' THEN CAST(round(value * 1000000) AS HUGEINT) END) AS s_pm10, count(CASE WHEN col = 'pm10' THEN value END) AS n_pm10,
    sum(CASE WHEN col = 'pm1' THEN CAST(round(value * 1000000) AS HUGEINT) END) AS s_pm1, count(CASE WHEN col = 'pm1' THEN value END) AS n_pm1,
    sum(CASE WHEN col = 'pm003' THEN CAST(round(value * 1000000) AS HUGEINT) END) AS s_pm003, count(CASE WHEN col = 'pm003' THEN value END) AS n_pm003,
    sum(CASE WHEN col = 'temperature' THEN CAST(round(value * 1000000) AS HUGEINT) END) AS s_temperature, count(CASE WHEN col = 'temperature' THEN value END) AS n_temperature,
    sum(CASE WHEN col = 'rh' THEN CAST(round(value * 1000000) AS HUGEINT) END) AS s_rh, count(CASE WHEN col = 'rh' THEN value END) AS n_rh
  FROM mapped WHERE col IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2
), wide AS (
  SELECT station_id, day,
    CAST((CASE WHEN n_pm25 > 0 THEN CAST(sign(s_pm25) * ((2 * abs(s_pm25) + 100 * n_pm25) // (200 * n_pm25)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS avg_pm25,
    CAST((CASE WHEN n_pm10 > 0 THEN CAST(sign(s_pm10) * ((2 * abs(s_pm10) + 100 * n_pm10) // (200 * n_pm10)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS avg_pm10,
    CAST((CASE WHEN n_pm1 > 0 THEN CAST(sign(s_pm1) * ((2 * abs(s_pm1) + 100 * n_pm1) // (200 * n_pm1)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS avg_pm1,
    CAST((CASE WHEN n_pm003 > 0 THEN CAST(sign(s_pm003) * ((2 * abs(s_pm003) + 100 * n_pm003) // (200 * n_pm003)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS avg_pm03,
    CAST((CASE WHEN n_temperature > 0 THEN CAST(sign(s_temperature) * ((2 * abs(s_temperature) + 100 * n_temperature) // (200 * n_temperature)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS avg_temp,
    CAST((CASE WHEN n_rh > 0 THEN CAST(sign(s_rh) * ((2 * abs(s_rh) + 100 * n_rh) // (200 * n_rh)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS avg_rh
  FROM grouped
)
SELECT *, (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) AS aqi, (CASE WHEN (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) IS NULL THEN NULL WHEN (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) >= 0 AND (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) <= 50 THEN 'Good' WHEN (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) >= 51 AND (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) <= 100 THEN 'Moderate' WHEN (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) >= 101 AND (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) >= 151 AND (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) <= 200 THEN 'Unhealthy' WHEN (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) >= 201 AND (CASE WHEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) WHEN (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) IS NULL THEN (CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) ELSE greatest((CASE WHEN avg_pm25 >= CAST(0.0 AS DOUBLE) AND avg_pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (avg_pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(12.1 AS DOUBLE) AND avg_pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (avg_pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(35.5 AS DOUBLE) AND avg_pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (avg_pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(55.5 AS DOUBLE) AND avg_pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (avg_pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(150.5 AS DOUBLE) AND avg_pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (avg_pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm25 >= CAST(250.5 AS DOUBLE) AND avg_pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (avg_pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), (CASE WHEN avg_pm10 >= CAST(0.0 AS DOUBLE) AND avg_pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (avg_pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(55.0 AS DOUBLE) AND avg_pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(155.0 AS DOUBLE) AND avg_pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(255.0 AS DOUBLE) AND avg_pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (avg_pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(355.0 AS DOUBLE) AND avg_pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (avg_pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN avg_pm10 >= CAST(425.0 AS DOUBLE) AND avg_pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (avg_pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END)) END) <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END) AS aqi_category FROM wide
