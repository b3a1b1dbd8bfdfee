-- Per symbol and month of the predicted session: count, MAE and RMSE.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, run_date
                                                ORDER BY written_at DESC, prediction_id DESC) AS rn
                   FROM predictions) WHERE rn = 1
), bars AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                                ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
                   FROM price_bars) WHERE rn = 1
), e AS (
    SELECT c.symbol, c.prediction_date, abs(c.predicted_close - b.close) AS err
    FROM cur c JOIN bars b ON c.symbol = b.symbol AND c.prediction_date = b.trading_date
    WHERE c.predicted_close IS NOT NULL AND NOT isnan(c.predicted_close)
      AND b.close IS NOT NULL AND NOT isnan(b.close)
)
SELECT symbol, date_trunc('month', prediction_date)::DATE, count(*), avg(err), sqrt(avg(err * err))
FROM e GROUP BY 1, 2
