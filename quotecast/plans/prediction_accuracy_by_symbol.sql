-- Per symbol: evaluated count, MAE, RMSE and direction hit rate against the
-- previous session's close.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, run_date
                                                ORDER BY written_at DESC, prediction_id DESC) AS rn
                   FROM predictions) WHERE rn = 1
), bars AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trading_date) AS ref FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                     ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
        FROM price_bars) WHERE rn = 1
), e AS (
    SELECT c.symbol, c.predicted_close AS p, b.close AS a, b.ref, abs(c.predicted_close - b.close) AS err,
           b.ref IS NOT NULL AND NOT isnan(b.ref) AS has_ref
    FROM cur c JOIN bars b ON c.symbol = b.symbol AND c.prediction_date = b.trading_date
    WHERE c.predicted_close IS NOT NULL AND NOT isnan(c.predicted_close)
      AND b.close IS NOT NULL AND NOT isnan(b.close)
)
SELECT symbol, count(*), avg(err), sqrt(avg(err * err)), count(*) FILTER (WHERE has_ref),
       CASE WHEN count(*) FILTER (WHERE has_ref) > 0 THEN
            (count(*) FILTER (WHERE has_ref AND sign(p - ref) = sign(a - ref)))::DOUBLE
            / count(*) FILTER (WHERE has_ref) END
FROM e GROUP BY symbol
