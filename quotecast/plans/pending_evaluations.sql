-- Current predictions whose prediction date has no bar load.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, run_date
                                                ORDER BY written_at DESC, prediction_id DESC) AS rn
                   FROM predictions) WHERE rn = 1
), last AS (SELECT symbol, max(trading_date) AS last_date FROM price_bars GROUP BY symbol)
SELECT c.symbol, c.run_date, c.prediction_date, c.predicted_close,
       CASE WHEN l.last_date IS NULL OR c.prediction_date > l.last_date THEN 'awaiting' ELSE 'no_session' END
FROM cur c LEFT JOIN last l ON c.symbol = l.symbol
WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.symbol = c.symbol AND b.trading_date = c.prediction_date)
