-- Each symbol's newest complete bar up to the newest session, scored with
-- the latest model trained by then; the run is dated on that session.
WITH run_day AS (SELECT max(trading_date) AS d FROM price_bars),
bars AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                                ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
                   FROM price_bars WHERE trading_date <= (SELECT d FROM run_day)) WHERE rn = 1
), feats AS (
    SELECT symbol, trading_date, open, high, low, close,
           lag(close, 1) OVER w AS prev_close,
           round(close - lag(close, 1) OVER w, 2) AS change,
           CASE WHEN lag(close, 1) OVER w = 0 THEN NULL
                ELSE round((close - lag(close, 1) OVER w) / lag(close, 1) OVER w * 100, 2) END AS pct_change,
           round((lag(close, 1) OVER w + lag(close, 2) OVER w + lag(close, 2) OVER w) / 3, 2) AS lagged_avg
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trading_date)
), complete AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC) AS rn FROM feats
        WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
          AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
          AND prev_close IS NOT NULL AND NOT isnan(prev_close) AND change IS NOT NULL AND NOT isnan(change)
          AND pct_change IS NOT NULL AND NOT isnan(pct_change)
          AND lagged_avg IS NOT NULL AND NOT isnan(lagged_avg)) WHERE rn = 1
), models AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trained_at DESC, model_id DESC) AS rn
                   FROM linear_models
                   WHERE CAST(trained_at AT TIME ZONE 'UTC' AS DATE) <= (SELECT d FROM run_day)) WHERE rn = 1
), valued AS (
    SELECT c.symbol, c.trading_date, m.model_id, m.intercept, m.coefficients, m.feature_names,
           list_transform(m.feature_names, lambda n: CASE n
               WHEN 'open' THEN c.open WHEN 'high' THEN c.high WHEN 'low' THEN c.low
               WHEN 'close' THEN c.close WHEN 'prev_close' THEN c.prev_close
               WHEN 'change' THEN c.change WHEN 'pct_change' THEN c.pct_change
               WHEN 'lagged_avg' THEN c.lagged_avg END) AS vals
    FROM complete c JOIN models m ON c.symbol = m.symbol
)
SELECT symbol, (SELECT d FROM run_day), trading_date, model_id,
       CASE WHEN len(coefficients) = len(feature_names) THEN
            round(intercept + list_sum(list_transform(generate_series(1, len(vals)),
                                                      lambda i: coefficients[i] * vals[i])), 2) END
FROM valued
