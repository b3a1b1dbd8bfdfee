-- Change of each stored model against the symbol's previous model with the
-- same feature list.
WITH m AS (
    SELECT * FROM linear_models WHERE len(coefficients) = len(feature_names)
), w AS (
    SELECT *, lag(model_id) OVER win AS prev_id, lag(coefficients) OVER win AS prev,
           lag(intercept) OVER win AS prev_intercept, lag(trained_at) OVER win AS prev_at
    FROM m WINDOW win AS (PARTITION BY symbol, feature_names ORDER BY trained_at, model_id)
)
SELECT symbol, model_id, prev_id, feature_names, trained_at,
       list_max(list_transform(generate_series(1, len(coefficients)),
                               lambda i: abs(coefficients[i] - prev[i]))),
       sqrt(list_sum(list_transform(generate_series(1, len(coefficients)),
                                    lambda i: (coefficients[i] - prev[i]) * (coefficients[i] - prev[i])))),
       intercept - prev_intercept,
       date_diff('day', CAST(prev_at AT TIME ZONE 'UTC' AS DATE), CAST(trained_at AT TIME ZONE 'UTC' AS DATE))
FROM w WHERE prev_id IS NOT NULL AND len(prev) = len(coefficients)
