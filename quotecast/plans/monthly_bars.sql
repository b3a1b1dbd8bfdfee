-- Calendar-month bars per symbol from complete current daily bars.
WITH bars AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                     ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
        FROM price_bars) WHERE rn = 1
      AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
)
SELECT symbol, date_trunc('month', trading_date)::DATE AS month,
       arg_min(open, trading_date), max(high), min(low), arg_max(close, trading_date),
       sum(shares_traded), count(*)
FROM bars GROUP BY ALL
