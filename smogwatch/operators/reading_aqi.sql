-- Banded AQI of every reading.
WITH idx AS (
  SELECT id, station_id, measured_at, (CASE WHEN pm25 >= CAST(0.0 AS DOUBLE) AND pm25 <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN pm25 >= CAST(12.1 AS DOUBLE) AND pm25 <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (pm25 - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN pm25 >= CAST(35.5 AS DOUBLE) AND pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (pm25 - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN pm25 >= CAST(55.5 AS DOUBLE) AND pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (pm25 - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN pm25 >= CAST(150.5 AS DOUBLE) AND pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN pm25 >= CAST(250.5 AS DOUBLE) AND pm25 <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) AS pm25_index, (CASE WHEN pm10 >= CAST(0.0 AS DOUBLE) AND pm10 <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN pm10 >= CAST(55.0 AS DOUBLE) AND pm10 <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (pm10 - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN pm10 >= CAST(155.0 AS DOUBLE) AND pm10 <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (pm10 - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN pm10 >= CAST(255.0 AS DOUBLE) AND pm10 <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (pm10 - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN pm10 >= CAST(355.0 AS DOUBLE) AND pm10 <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (pm10 - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN pm10 >= CAST(425.0 AS DOUBLE) AND pm10 <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (pm10 - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END) AS pm10_index FROM readings
)
SELECT *, (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) AS aqi, (CASE WHEN (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) IS NULL THEN NULL WHEN (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) >= 0 AND (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) <= 50 THEN 'Good' WHEN (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) >= 51 AND (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) <= 100 THEN 'Moderate' WHEN (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) >= 101 AND (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) >= 151 AND (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) <= 200 THEN 'Unhealthy' WHEN (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) >= 201 AND (CASE WHEN pm25_index IS NULL THEN pm10_index WHEN pm10_index IS NULL THEN pm25_index ELSE greatest(pm25_index, pm10_index) END) <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END) AS aqi_category FROM idx
