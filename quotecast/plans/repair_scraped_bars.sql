-- Placeholder bars replaced by the feed's final bar where one exists.
WITH bars AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                                ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
                   FROM price_bars) WHERE rn = 1
), feed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                                ORDER BY fetched_at DESC, close DESC, open DESC) AS rn
                   FROM feed_bars) WHERE rn = 1
), j AS (
    SELECT b.*, coalesce(b.open = 25000.0 AND b.shares_traded = 0, false) AS ph, f.symbol IS NOT NULL AS hit,
           f.open AS fo, f.high AS fh, f.low AS fl, f.close AS fc, f.volume AS fv
    FROM bars b LEFT JOIN feed f ON b.symbol = f.symbol AND b.trading_date = f.bar_date
)
SELECT symbol, trading_date,
       CASE WHEN ph AND hit THEN round_even(fo, 2) ELSE open END,
       CASE WHEN ph AND hit THEN round_even(fh, 2) ELSE high END,
       CASE WHEN ph AND hit THEN round_even(fl, 2) ELSE low END,
       CASE WHEN ph AND hit THEN round_even(fc, 2) ELSE close END,
       CASE WHEN ph AND hit THEN fv ELSE shares_traded END,
       CASE WHEN ph AND hit THEN NULL ELSE turnover END,
       CASE WHEN ph AND hit THEN 'repaired' WHEN ph THEN 'unrepaired' ELSE 'kept' END
FROM j
