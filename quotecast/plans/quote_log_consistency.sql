-- Every legacy log row with the ordered list of its internal inconsistencies.
WITH p AS (
    SELECT *, TRY_CAST(regexp_replace(replace(regexp_replace(change_percent, '^\s+|\s+$', '', 'g'), ' ', ''),
                                      '%$', '') AS DOUBLE) AS pct
    FROM quote_log
)
SELECT symbol, trading_date, close, prev_close, day_low, day_high, change, day_range, change_in_index,
       change_percent,
       list_filter([
           CASE WHEN coalesce(abs(change - (close - prev_close)) > 0.011, false) THEN 'change_mismatch' END,
           CASE WHEN coalesce(change_in_index <> change, false) THEN 'index_change_mismatch' END,
           CASE WHEN coalesce(abs(day_range - (day_high - day_low)) > 0.011, false) THEN 'range_mismatch' END,
           CASE WHEN coalesce(day_low > day_high, false) THEN 'low_above_high' END,
           CASE WHEN coalesce(close < day_low OR close > day_high, false) THEN 'close_outside_range' END,
           CASE WHEN coalesce(prev_close <> 0 AND abs(pct - change / prev_close * 100) > 0.011, false)
                THEN 'percent_mismatch' END], lambda x: x IS NOT NULL)
FROM p
