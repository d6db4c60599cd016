-- Block statistics: every complete block of 60 consecutive readings per station.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measured_at, id) AS seq FROM readings
), grouped AS (
  SELECT station_id, CAST((seq - 1) // 60 AS INTEGER) AS block_no,
    count(*) AS n_rows,
    min(measured_at) AS first_at,
    max(measured_at) AS last_at,
    min(pm1) AS min_pm1,
    max(pm1) AS max_pm1,
    sum(CAST(round(pm1 * 1000000) AS HUGEINT)) AS s_pm1,
    count(pm1) AS n_pm1,
    stddev_pop(pm1) AS sd_pm1,
    min(pm10) AS min_pm10,
    max(pm10) AS max_pm10,
    sum(CAST(round(pm10 * 1000000) AS HUGEINT)) AS s_pm10,
    count(pm10) AS n_pm10,
    stddev_pop(pm10) AS sd_pm10,
    min(pm25) AS min_pm25,
    max(pm25) AS max_pm25,
    sum(CAST(round(pm25 * 1000000) AS HUGEINT)) AS s_pm25,
    count(pm25) AS n_pm25,
    stddev_pop(pm25) AS sd_pm25,
    min(rh) AS min_rh,
    max(rh) AS max_rh,
    sum(CAST(round(rh * 1000000) AS HUGEINT)) AS s_rh,
    count(rh) AS n_rh,
    stddev_pop(rh) AS sd_rh,
    min(temperature) AS min_temp,
    max(temperature) AS max_temp,
    sum(CAST(round(temperature * 1000000) AS HUGEINT)) AS s_temp,
    count(temperature) AS n_temp,
    stddev_pop(temperature) AS sd_temp,
    min(pm003) AS min_pm003,
    max(pm003) AS max_pm003,
    sum(CAST(round(pm003 * 1000000) AS HUGEINT)) AS s_pm003,
    count(pm003) AS n_pm003,
    stddev_pop(pm003) AS sd_pm003
  FROM numbered GROUP BY 1, 2
), stats AS (
  SELECT station_id,
  block_no,
  first_at,
  last_at,
  min_pm1,
  max_pm1,
  CAST((CASE WHEN n_pm1 > 0 THEN CAST(sign(s_pm1) * ((2 * abs(s_pm1) + 100 * n_pm1) // (200 * n_pm1)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS mean_pm1,
  CASE WHEN n_pm1 > 0 THEN round(sd_pm1, 4) END AS std_pm1,
  min_pm10,
  max_pm10,
  CAST((CASE WHEN n_pm10 > 0 THEN CAST(sign(s_pm10) * ((2 * abs(s_pm10) + 100 * n_pm10) // (200 * n_pm10)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS mean_pm10,
  CASE WHEN n_pm10 > 0 THEN round(sd_pm10, 4) END AS std_pm10,
  min_pm25,
  max_pm25,
  CAST((CASE WHEN n_pm25 > 0 THEN CAST(sign(s_pm25) * ((2 * abs(s_pm25) + 100 * n_pm25) // (200 * n_pm25)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS mean_pm25,
  CASE WHEN n_pm25 > 0 THEN round(sd_pm25, 4) END AS std_pm25,
  min_rh,
  max_rh,
  CAST((CASE WHEN n_rh > 0 THEN CAST(sign(s_rh) * ((2 * abs(s_rh) + 100 * n_rh) // (200 * n_rh)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS mean_rh,
  CASE WHEN n_rh > 0 THEN round(sd_rh, 4) END AS std_rh,
  min_temp,
  max_temp,
  CAST((CASE WHEN n_temp > 0 THEN CAST(sign(s_temp) * ((2 * abs(s_temp) + 100 * n_temp) // (200 * n_temp)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS mean_temp,
  CASE WHEN n_temp > 0 THEN round(sd_temp, 4) END AS std_temp,
  min_pm003,
  max_pm003,
  CAST((CASE WHEN n_pm003 > 0 THEN CAST(sign(s_pm003) * ((2 * abs(s_pm003) + 100 * n_pm003) // (200 * n_pm003)) AS DOUBLE) / CAST(10000 AS DOUBLE) END) AS DOUBLE) AS mean_pm003,
  CASE WHEN n_pm003 > 0 THEN round(sd_pm003, 4) END AS std_pm003
  FROM grouped WHERE n_rows = 60
)
SELECT *, (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) AS aqi, (CASE WHEN (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) IS NULL THEN NULL WHEN (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) >= 0 AND (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) <= 50 THEN 'Good' WHEN (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) >= 51 AND (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) <= 100 THEN 'Moderate' WHEN (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) >= 101 AND (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) >= 151 AND (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) <= 200 THEN 'Unhealthy' WHEN (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) >= 201 AND (CASE WHEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) WHEN nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) IS NULL THEN nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0) ELSE greatest(nullif((CASE WHEN nullif(mean_pm25, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(12.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(12.0 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(12.1 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(35.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(23.299999999999997 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(12.1 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(35.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(19.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(35.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(55.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(94.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(55.5 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(150.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(99.9 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm25, 0) >= CAST(250.5 AS DOUBLE) AND nullif(mean_pm25, 0) <= CAST(500.4 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(249.89999999999998 AS DOUBLE) * (nullif(mean_pm25, 0) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0), nullif((CASE WHEN nullif(mean_pm10, 0) >= CAST(0.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(54.0 AS DOUBLE) THEN CAST(round_even(CAST(50.0 AS DOUBLE) / CAST(54.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(55.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(154.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(55.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(155.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(254.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(155.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(255.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(354.0 AS DOUBLE) THEN CAST(round_even(CAST(49.0 AS DOUBLE) / CAST(99.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(255.0 AS DOUBLE)) + CAST(151.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(355.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(424.0 AS DOUBLE) THEN CAST(round_even(CAST(99.0 AS DOUBLE) / CAST(69.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(355.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER) WHEN nullif(mean_pm10, 0) >= CAST(425.0 AS DOUBLE) AND nullif(mean_pm10, 0) <= CAST(604.0 AS DOUBLE) THEN CAST(round_even(CAST(199.0 AS DOUBLE) / CAST(179.0 AS DOUBLE) * (nullif(mean_pm10, 0) - CAST(425.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER) END), 0)) END) <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END) AS aqi_category FROM stats
