-- One feed-log row per poll (symbol, fetched_at): the last bar rounded
-- half-to-even, and the change against the poll's previous bar.
WITH bars AS (
    SELECT symbol, fetched_at, bar_date,
           arg_max(open, close) AS open, arg_max(high, close) AS high, arg_max(low, close) AS low,
           max(close) AS close
    FROM (SELECT DISTINCT * FROM feed_bars) GROUP BY symbol, fetched_at, bar_date
), ranked AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol, fetched_at ORDER BY bar_date) AS prev,
           row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY bar_date DESC) AS rn
    FROM bars
)
SELECT symbol, bar_date, round_even(open, 2), round_even(high, 2), round_even(low, 2), round_even(close, 2),
       CASE WHEN prev IS NULL THEN 0.0 ELSE round_even(round_even(close, 2) - prev, 4) END,
       CASE WHEN prev IS NULL OR prev = 0 THEN 0.0
            ELSE round_even((round_even(close, 2) - prev) / prev * 100, 2) END,
       fetched_at
FROM ranked WHERE rn = 1
