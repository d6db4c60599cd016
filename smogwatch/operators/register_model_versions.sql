-- Winners numbered per model name by (trained_at, training_id).
WITH best AS (
WITH started AS (SELECT training_id, min(started_at) AS trained_at FROM model_runs GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY training_id ORDER BY rmse,
    CASE algorithm WHEN 'linear' THEN 0 WHEN 'random_forest' THEN 1 WHEN 'gradient_boosting' THEN 2 ELSE 3 END,
    run_id) AS r
  FROM model_runs WHERE status = 'FINISHED' AND rmse IS NOT NULL
)
SELECT r.training_id, model_name, experiment, run_id, algorithm, rmse, mae, s.trained_at
FROM ranked r JOIN started s USING (training_id) WHERE r = 1
)
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY trained_at, training_id) AS INTEGER) AS model_version,
  training_id, run_id, algorithm, rmse, mae, trained_at
FROM best
