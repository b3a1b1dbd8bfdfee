-- History close against the feed's final close per symbol and session.
WITH bars AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                                ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
                   FROM price_bars) WHERE rn = 1
), feed AS (
    SELECT symbol, bar_date, round_even(close, 2) AS f FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                     ORDER BY fetched_at DESC, close DESC, open DESC) AS rn
        FROM feed_bars) WHERE rn = 1
), j AS (
    SELECT coalesce(b.symbol, f.symbol) AS symbol, coalesce(b.trading_date, f.bar_date) AS trading_date,
           b.close AS h, f.f, b.symbol IS NOT NULL AS has_h, f.symbol IS NOT NULL AS has_f
    FROM bars b FULL JOIN feed f ON b.symbol = f.symbol AND b.trading_date = f.bar_date
)
SELECT symbol, trading_date, h, f,
       CASE WHEN NOT has_f THEN 'history_only' WHEN NOT has_h THEN 'feed_only'
            WHEN h IS NULL OR isnan(h) OR f IS NULL OR isnan(f) THEN 'missing_close'
            WHEN abs(h - f) <= 0.01 + 1e-9 THEN 'match' ELSE 'mismatch' END
FROM j
