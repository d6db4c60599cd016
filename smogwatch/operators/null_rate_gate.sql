-- NULL share of pm25, pm10 and pm1 per station (2 places, half away from zero) and the gate.
WITH c AS (
  SELECT station_id, count(*) AS n_rows,
    count(*) - count(pm25) AS n25, count(*) - count(pm10) AS n10, count(*) - count(pm1) AS n1
  FROM readings GROUP BY 1
), p AS (
  SELECT station_id, n_rows,
    CAST((20000 * n25 + n_rows) // (2 * n_rows) AS DOUBLE) / 100 AS null_pct_pm25,
    CAST((20000 * n10 + n_rows) // (2 * n_rows) AS DOUBLE) / 100 AS null_pct_pm10,
    CAST((20000 * n1 + n_rows) // (2 * n_rows) AS DOUBLE) / 100 AS null_pct_pm1
  FROM c
)
SELECT *, NOT (null_pct_pm25 > 50 OR null_pct_pm10 > 50) AS passed FROM p
