-- Every session scored with its symbol's current usable model, coefficients
-- matched to features by name; sessions missing a named feature are left out.
WITH bars AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                                ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
                   FROM price_bars) WHERE rn = 1
), feats AS (
    SELECT symbol, trading_date, open, high, low, close,
           lag(close, 1) OVER w AS prev_close,
           round(close - lag(close, 1) OVER w, 2) AS change,
           round((lag(close, 1) OVER w + lag(close, 2) OVER w + lag(close, 2) OVER w) / 3, 2) AS lagged_avg
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trading_date)
), models AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trained_at DESC, model_id DESC) AS rn
                   FROM linear_models) WHERE rn = 1 AND intercept IS NOT NULL
                                             AND len(coefficients) = len(feature_names)
), valued AS (
    SELECT f.symbol, f.trading_date, m.model_id, m.intercept, m.coefficients,
           list_transform(m.feature_names, lambda n: CASE n
               WHEN 'open' THEN f.open WHEN 'high' THEN f.high WHEN 'low' THEN f.low
               WHEN 'close' THEN f.close WHEN 'prev_close' THEN f.prev_close
               WHEN 'change' THEN f.change WHEN 'lagged_avg' THEN f.lagged_avg END) AS vals
    FROM feats f JOIN models m ON f.symbol = m.symbol
)
SELECT symbol, trading_date, model_id,
       intercept + list_sum(list_transform(generate_series(1, len(vals)), lambda i: coefficients[i] * vals[i]))
FROM valued
WHERE len(list_filter(vals, lambda v: v IS NULL OR isnan(v))) = 0
