-- Whether each written prediction names a stored model of its own symbol
-- that existed by the run date.
SELECT p.prediction_id, p.symbol, p.model_id,
       CASE WHEN p.model_id IS NULL THEN 'no_model_id'
            WHEN m.model_id IS NULL THEN 'unknown_model'
            WHEN m.symbol <> p.symbol THEN 'other_symbol'
            WHEN CAST(m.trained_at AT TIME ZONE 'UTC' AS DATE) > p.run_date THEN 'trained_after_run'
            ELSE 'ok' END
FROM predictions p LEFT JOIN linear_models m ON p.model_id = m.model_id
