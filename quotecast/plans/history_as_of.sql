-- History as known after every load: the latest load per (symbol, trading_date).
SELECT symbol, trading_date, open, high, low, close, shares_traded, turnover, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                 ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
    FROM price_bars)
WHERE rn = 1
