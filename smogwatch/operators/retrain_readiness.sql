-- One retraining decision per station: wait, invalid, too_few or train.
WITH last AS (SELECT station_id, max(trained_at) AS t FROM training_log GROUP BY 1),
c AS (
  SELECT r.station_id, count(*) AS n_rows,
    count(*) FILTER (WHERE l.t IS NULL OR r.measured_at > l.t) AS new_rows,
    count(*) - count(pm25) AS n25, count(*) - count(pm10) AS n10,
    count(*) FILTER (WHERE pm1 IS NOT NULL AND pm10 IS NOT NULL AND pm25 IS NOT NULL) AS complete_rows
  FROM readings r LEFT JOIN last l USING (station_id) GROUP BY 1
), g AS (
  SELECT station_id, new_rows, new_rows >= 2 AS gate_ready,
    NOT (CAST((20000 * n25 + n_rows) // (2 * n_rows) AS DOUBLE) / 100 > 50
         OR CAST((20000 * n10 + n_rows) // (2 * n_rows) AS DOUBLE) / 100 > 50) AS nulls_ok,
    complete_rows
  FROM c
)
SELECT *, CASE WHEN NOT gate_ready THEN 'wait' WHEN NOT nulls_ok THEN 'invalid'
  WHEN complete_rows < 100 THEN 'too_few' ELSE 'train' END AS decision
FROM g
