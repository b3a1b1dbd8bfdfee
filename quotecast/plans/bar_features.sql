-- Per-session features: latest load per (symbol, trading_date), then by date
-- per symbol the previous close, the change, the percent change (null when the
-- previous close is 0) and the average of closes one, two and two rows back.
WITH bars AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                     ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
        FROM price_bars) WHERE rn = 1
), lagged AS (
    SELECT symbol, trading_date, close,
           lag(close, 1) OVER w AS prev_close,
           lag(close, 2) OVER w AS c2
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trading_date)
)
SELECT symbol, trading_date, close, prev_close,
       round(close - prev_close, 2) + 0.0 AS change,
       CASE WHEN prev_close = 0 THEN NULL
            ELSE round((close - prev_close) / prev_close * 100, 2) + 0.0 END AS pct_change,
       round((prev_close + c2 + c2) / 3, 2) + 0.0 AS lagged_avg
FROM lagged
