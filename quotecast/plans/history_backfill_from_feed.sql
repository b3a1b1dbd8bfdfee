-- Current history plus the feed's final bar for sessions the history lacks.
WITH bars AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                                ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
                   FROM price_bars) WHERE rn = 1
), feed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                                ORDER BY fetched_at DESC, close DESC, open DESC) AS rn
                   FROM feed_bars) WHERE rn = 1
)
SELECT symbol, trading_date, open, high, low, close, shares_traded, turnover, 'history' FROM bars
UNION ALL
SELECT f.symbol, f.bar_date, round_even(f.open, 2), round_even(f.high, 2), round_even(f.low, 2),
       round_even(f.close, 2), f.volume, NULL::DOUBLE, 'feed'
FROM feed f WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = f.symbol AND b.trading_date = f.bar_date)
