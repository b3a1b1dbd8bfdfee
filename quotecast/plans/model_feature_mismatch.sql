-- Stored models whose coefficient count differs from their feature count.
SELECT model_id, symbol, trained_at, len(feature_names)::INTEGER, len(coefficients)::INTEGER
FROM linear_models WHERE len(feature_names) <> len(coefficients)
