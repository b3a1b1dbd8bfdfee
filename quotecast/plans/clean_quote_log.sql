-- Typed distinct rows of the legacy quote log; rows whose date reads in
-- neither dd-MM-yyyy nor yyyy-MM-dd are left out.
WITH t AS (
    SELECT *, regexp_replace(trading_date, '^\s+|\s+$', '', 'g') AS d FROM quote_log
), p AS (
    SELECT symbol,
           coalesce(CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                         THEN try_strptime(d, '%d-%m-%Y')::DATE END,
                    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN try_strptime(d, '%Y-%m-%d')::DATE END) AS trading_date,
           close, prev_close, day_low, day_high, change, day_range, change_in_index,
           TRY_CAST(regexp_replace(replace(regexp_replace(change_percent, '^\s+|\s+$', '', 'g'), ' ', ''),
                                   '%$', '') AS DOUBLE) AS change_percent
    FROM t
)
SELECT DISTINCT * FROM p WHERE trading_date IS NOT NULL
