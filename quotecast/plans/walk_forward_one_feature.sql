-- Daily refit of close on prev_close over the 210 sessions before each
-- session (latest load per symbol and session), as DuckDB's own regression
-- aggregates compute it over a sliding frame.
WITH bars AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                     ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
        FROM price_bars) WHERE rn = 1
), lagged AS (
    SELECT symbol, trading_date, close,
           lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS prev_close
    FROM bars
), pairs AS (
    SELECT *,
           CASE WHEN close IS NOT NULL AND NOT isnan(close)
                 AND prev_close IS NOT NULL AND NOT isnan(prev_close) THEN close END AS y,
           CASE WHEN close IS NOT NULL AND NOT isnan(close)
                 AND prev_close IS NOT NULL AND NOT isnan(prev_close) THEN prev_close END AS x
    FROM lagged
), fitted AS (
    SELECT symbol, trading_date, prev_close,
           regr_count(y, x) OVER w AS n_pairs,
           CASE WHEN regr_count(y, x) OVER w >= 2 AND var_pop(x) OVER w > 0
                THEN regr_slope(y, x) OVER w END AS slope,
           CASE WHEN regr_count(y, x) OVER w >= 2 AND var_pop(x) OVER w > 0
                THEN regr_intercept(y, x) OVER w END AS intercept
    FROM pairs
    WINDOW w AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 210 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, trading_date, n_pairs, slope, intercept, intercept + slope * prev_close AS prediction
FROM fitted
