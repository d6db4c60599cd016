-- Readings after each station's last training and whether at least 2 arrived.
WITH last AS (SELECT station_id, max(trained_at) AS last_trained_at FROM training_log GROUP BY 1)
SELECT r.station_id, max(l.last_trained_at) AS last_trained_at,
  count(*) FILTER (WHERE l.last_trained_at IS NULL OR r.measured_at > l.last_trained_at) AS new_rows,
  count(*) FILTER (WHERE l.last_trained_at IS NULL OR r.measured_at > l.last_trained_at) >= 2 AS ready
FROM readings r LEFT JOIN last l USING (station_id)
GROUP BY r.station_id
