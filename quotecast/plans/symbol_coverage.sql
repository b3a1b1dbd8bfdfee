-- Per symbol: span, session count, complete bars and longest calendar gap.
WITH bars AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                     ORDER BY loaded_at DESC, open DESC, close DESC) AS rn
        FROM price_bars) WHERE rn = 1
), gaps AS (
    SELECT *, trading_date - lag(trading_date) OVER (PARTITION BY symbol ORDER BY trading_date) AS gap
    FROM bars
)
SELECT symbol, min(trading_date), max(trading_date), count(*),
       count(*) FILTER (WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
                        AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)),
       max(gap)::INTEGER
FROM gaps GROUP BY symbol
