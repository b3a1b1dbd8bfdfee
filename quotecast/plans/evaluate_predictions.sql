-- The newest run's current predictions joined to the current bar of their
-- prediction date, with the absolute error.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY written_at DESC, prediction_id DESC) AS rn
                   FROM predictions WHERE run_date = (SELECT max(run_date) FROM predictions))
    WHERE rn = 1
), bars AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                                ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
                   FROM price_bars) WHERE rn = 1
)
SELECT c.symbol, c.run_date, c.prediction_date, c.predicted_close, b.open, b.high, b.low, b.close,
       b.shares_traded, b.turnover, abs(c.predicted_close - b.close)
FROM cur c JOIN bars b ON c.symbol = b.symbol AND c.prediction_date = b.trading_date
