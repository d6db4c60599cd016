-- Audit rows of a backfill over 2025-01-05..2025-01-31: stations ready in the range and passing the
-- NULL-rate gate over their in-range rows, with the rows in range (ran_at left out).
WITH inr AS (
  SELECT * FROM readings WHERE measured_at >= TIMESTAMPTZ '2025-01-05 00:00:00+00'
                           AND measured_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'
), c AS (
  SELECT station_id, count(*) AS rows_in_range,
    count(*) FILTER (WHERE pm1 IS NOT NULL AND pm10 IS NOT NULL AND pm25 IS NOT NULL) AS complete_rows,
    count(*) - count(pm25) AS n25, count(*) - count(pm10) AS n10
  FROM inr GROUP BY 1
)
SELECT station_id, TIMESTAMPTZ '2025-01-05 00:00:00+00' AS start_date, TIMESTAMPTZ '2025-01-31 00:00:00+00' AS end_date,
  rows_in_range AS rows_used
FROM c
WHERE complete_rows >= 100
  AND NOT (CAST((20000 * n25 + rows_in_range) // (2 * rows_in_range) AS DOUBLE) / 100 > 50
           OR CAST((20000 * n10 + rows_in_range) // (2 * rows_in_range) AS DOUBLE) / 100 > 50)
