-- Rows per station between 2025-01-05 and 2025-01-31 (inclusive) and complete rows among them.
WITH c AS (
  SELECT station_id,
    count(*) FILTER (WHERE measured_at >= TIMESTAMPTZ '2025-01-05 00:00:00+00'
                       AND measured_at < TIMESTAMPTZ '2025-02-01 00:00:00+00') AS rows_in_range,
    count(*) FILTER (WHERE measured_at >= TIMESTAMPTZ '2025-01-05 00:00:00+00'
                       AND measured_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'
                       AND pm1 IS NOT NULL AND pm10 IS NOT NULL AND pm25 IS NOT NULL) AS complete_rows
  FROM readings GROUP BY 1
)
SELECT *, CASE WHEN rows_in_range = 0 THEN 'no_data' WHEN complete_rows < 100 THEN 'too_few'
  ELSE 'ready' END AS status
FROM c
