-- The newest run date's current predictions: per symbol the latest write.
SELECT symbol, prediction_id, prediction_date, predicted_close, model_id, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY written_at DESC, prediction_id DESC) AS rn
      FROM predictions WHERE run_date = (SELECT max(run_date) FROM predictions))
WHERE rn = 1
