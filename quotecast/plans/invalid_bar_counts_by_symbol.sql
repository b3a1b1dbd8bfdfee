-- Per symbol: loads, loads breaking any rule, and loads breaking each rule.
WITH r AS (
    SELECT symbol,
        (open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
         OR close IS NULL OR isnan(close)) AS missing_price,
        (coalesce(NOT isnan(open) AND open <= 0, false) OR coalesce(NOT isnan(high) AND high <= 0, false)
         OR coalesce(NOT isnan(low) AND low <= 0, false) OR coalesce(NOT isnan(close) AND close <= 0, false))
            AS non_positive_price,
        coalesce(NOT isnan(low) AND NOT isnan(high) AND low > high, false) AS low_above_high,
        (coalesce(NOT isnan(open) AND NOT isnan(low) AND open < low, false)
         OR coalesce(NOT isnan(open) AND NOT isnan(high) AND open > high, false)) AS open_outside_range,
        (coalesce(NOT isnan(close) AND NOT isnan(low) AND close < low, false)
         OR coalesce(NOT isnan(close) AND NOT isnan(high) AND close > high, false)) AS close_outside_range,
        coalesce(open = 25000.0 AND shares_traded = 0, false) AS placeholder_open,
        coalesce(dayofweek(trading_date) = 0, false) AS sunday_date
    FROM price_bars
)
SELECT symbol, count(*) AS n_rows,
       count(*) FILTER (WHERE missing_price OR non_positive_price OR low_above_high OR open_outside_range
                        OR close_outside_range OR placeholder_open OR sunday_date) AS n_invalid,
       count(*) FILTER (WHERE missing_price), count(*) FILTER (WHERE non_positive_price),
       count(*) FILTER (WHERE low_above_high), count(*) FILTER (WHERE open_outside_range),
       count(*) FILTER (WHERE close_outside_range), count(*) FILTER (WHERE placeholder_open),
       count(*) FILTER (WHERE sunday_date)
FROM r GROUP BY symbol
