-- Production decisions per version: promoted when first or strictly better than the holder.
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
), v AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY trained_at, training_id) AS INTEGER) AS model_version FROM best
), inc AS (
  SELECT v.*, (SELECT p.model_version FROM v p WHERE p.model_name = v.model_name AND p.model_version < v.model_version
               ORDER BY p.rmse, p.model_version LIMIT 1) AS incumbent_version,
    (SELECT p.model_version FROM v p WHERE p.model_name = v.model_name ORDER BY p.rmse, p.model_version LIMIT 1) AS holder
  FROM v
)
SELECT i.model_name, i.model_version, i.rmse, i.incumbent_version,
  i.incumbent_version IS NULL OR i.rmse < (SELECT p.rmse FROM v p WHERE p.model_name = i.model_name AND p.model_version = i.incumbent_version) AS promoted,
  i.model_version = i.holder AS is_production,
  CASE WHEN i.model_version = i.holder THEN 'Production' ELSE 'Archived' END AS stage
FROM inc i
