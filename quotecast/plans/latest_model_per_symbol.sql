-- The current model per symbol and whether it can score.
SELECT symbol, model_id, trained_at, feature_names, coefficients, intercept, horizon,
       coalesce(intercept IS NOT NULL AND len(coefficients) = len(feature_names), false)
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trained_at DESC, model_id DESC) AS rn
      FROM linear_models) WHERE rn = 1
