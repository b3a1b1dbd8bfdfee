-- Symbol-sessions loaded more than once, with distinct rows and closes.
SELECT symbol, trading_date, count(*) AS n_rows,
       count(DISTINCT (symbol, trading_date, open, high, low, close, shares_traded, turnover, loaded_at)),
       count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END),
       min(loaded_at), max(loaded_at)
FROM price_bars GROUP BY symbol, trading_date HAVING count(*) > 1
