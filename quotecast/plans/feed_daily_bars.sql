-- One bar per symbol and session: the values (nulls included) of the row
-- seen by the latest poll, with the number of polls that returned the bar.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                 ORDER BY fetched_at DESC, open DESC, close DESC) AS rn,
           count(DISTINCT fetched_at) OVER (PARTITION BY symbol, bar_date) AS n_polls
    FROM feed_bars
)
SELECT symbol, bar_date, open, high, low, close, volume, n_polls, fetched_at
FROM ranked WHERE rn = 1
