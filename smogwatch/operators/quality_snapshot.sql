-- Row count, mean NULL share over all columns, minutes since the newest record and status of four tables
-- as of 2025-03-02 00:00 UTC, stale after 120 minutes.
SELECT 'readings' AS asset_name, TIMESTAMPTZ '2025-03-02 00:00:00+00' AS checked_at, count(*) AS row_count,
  CASE WHEN count(*) > 0 THEN (CAST(100 AS DOUBLE) * (count(*) - count("id")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("station_id")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("measured_at")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("pm1")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("pm10")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("pm25")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("rh")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("temperature")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("pm003")) / count(*)) / CAST(9 AS DOUBLE) END AS null_pct,
  CASE WHEN count(*) > 0 THEN CAST(epoch_us(TIMESTAMPTZ '2025-03-02 00:00:00+00') - epoch_us(max(measured_at)) AS DOUBLE) / 1e6 / CAST(60 AS DOUBLE) END AS freshness_mins,
  CASE WHEN count(*) = 0 THEN 'empty' WHEN CAST(epoch_us(TIMESTAMPTZ '2025-03-02 00:00:00+00') - epoch_us(max(measured_at)) AS DOUBLE) / 1e6 / CAST(60 AS DOUBLE) > 120 THEN 'stale' ELSE 'fresh' END AS status
FROM readings
UNION ALL
SELECT 'parameter_readings' AS asset_name, TIMESTAMPTZ '2025-03-02 00:00:00+00' AS checked_at, count(*) AS row_count,
  CASE WHEN count(*) > 0 THEN (CAST(100 AS DOUBLE) * (count(*) - count("reading_id")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("station_id")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("sensor_id")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("parameter")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("measured_at")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("value")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("received_at")) / count(*)) / CAST(7 AS DOUBLE) END AS null_pct,
  CASE WHEN count(*) > 0 THEN CAST(epoch_us(TIMESTAMPTZ '2025-03-02 00:00:00+00') - epoch_us(max(received_at)) AS DOUBLE) / 1e6 / CAST(60 AS DOUBLE) END AS freshness_mins,
  CASE WHEN count(*) = 0 THEN 'empty' WHEN CAST(epoch_us(TIMESTAMPTZ '2025-03-02 00:00:00+00') - epoch_us(max(received_at)) AS DOUBLE) / 1e6 / CAST(60 AS DOUBLE) > 120 THEN 'stale' ELSE 'fresh' END AS status
FROM parameter_readings
UNION ALL
SELECT 'forecasts' AS asset_name, TIMESTAMPTZ '2025-03-02 00:00:00+00' AS checked_at, count(*) AS row_count,
  CASE WHEN count(*) > 0 THEN (CAST(100 AS DOUBLE) * (count(*) - count("forecast_id")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("station_id")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("model_version")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("predicted_at")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("inputs_until")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("pm25_predicted")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("pm10_predicted")) / count(*)) / CAST(7 AS DOUBLE) END AS null_pct,
  CASE WHEN count(*) > 0 THEN CAST(epoch_us(TIMESTAMPTZ '2025-03-02 00:00:00+00') - epoch_us(max(predicted_at)) AS DOUBLE) / 1e6 / CAST(60 AS DOUBLE) END AS freshness_mins,
  CASE WHEN count(*) = 0 THEN 'empty' WHEN CAST(epoch_us(TIMESTAMPTZ '2025-03-02 00:00:00+00') - epoch_us(max(predicted_at)) AS DOUBLE) / 1e6 / CAST(60 AS DOUBLE) > 120 THEN 'stale' ELSE 'fresh' END AS status
FROM forecasts
UNION ALL
SELECT 'topic_messages' AS asset_name, TIMESTAMPTZ '2025-03-02 00:00:00+00' AS checked_at, count(*) AS row_count,
  CASE WHEN count(*) > 0 THEN (CAST(100 AS DOUBLE) * (count(*) - count("message_id")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("topic")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("topic_partition")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("msg_offset")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("msg_timestamp")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("msg_key")) / count(*) + CAST(100 AS DOUBLE) * (count(*) - count("value")) / count(*)) / CAST(7 AS DOUBLE) END AS null_pct,
  CASE WHEN count(*) > 0 THEN CAST(epoch_us(TIMESTAMPTZ '2025-03-02 00:00:00+00') - epoch_us(max(msg_timestamp)) AS DOUBLE) / 1e6 / CAST(60 AS DOUBLE) END AS freshness_mins,
  CASE WHEN count(*) = 0 THEN 'empty' WHEN CAST(epoch_us(TIMESTAMPTZ '2025-03-02 00:00:00+00') - epoch_us(max(msg_timestamp)) AS DOUBLE) / 1e6 / CAST(60 AS DOUBLE) > 120 THEN 'stale' ELSE 'fresh' END AS status
FROM topic_messages
