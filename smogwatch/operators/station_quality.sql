-- Completeness and freshness of each station's readings as of 2025-03-02 00:00 UTC.
WITH c AS (
  SELECT station_id, count(*) AS n_rows,
    (CAST(100 AS DOUBLE) * (count(*) - count(pm1)) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count(pm10)) / count(*)
     + CAST(100 AS DOUBLE) * (count(*) - count(pm25)) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count(rh)) / count(*)
     + CAST(100 AS DOUBLE) * (count(*) - count(temperature)) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count(pm003)) / count(*)) / CAST(6 AS DOUBLE) AS null_pct,
    max(measured_at) AS last_measured_at
  FROM readings GROUP BY 1
)
SELECT station_id, n_rows, null_pct, last_measured_at,
  CAST(epoch_us(TIMESTAMPTZ '2025-03-02 00:00:00+00') - epoch_us(last_measured_at) AS DOUBLE) / 1e6 / CAST(60 AS DOUBLE) AS freshness_mins,
  CASE WHEN CAST(epoch_us(TIMESTAMPTZ '2025-03-02 00:00:00+00') - epoch_us(last_measured_at) AS DOUBLE) / 1e6 / CAST(60 AS DOUBLE) > 120
    THEN 'stale' ELSE 'fresh' END AS status
FROM c
