WITH bars AS (
    SELECT symbol, trading_date, arg_max(close, loaded_at) AS close
    FROM price_bars
    WHERE isfinite(close) AND isfinite(low) AND isfinite(high) AND close > 0 AND close BETWEEN low AND high
    GROUP BY ALL),
lagged AS (
    SELECT *, lag(close) OVER w AS c1, lag(close, 2) OVER w AS c2, lead(close) OVER w AS label,
           lead(trading_date) OVER w AS label_date
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trading_date)),
series AS (
    SELECT *, close / c1 - 1 AS a, (c1 + c2 + c2) / (3 * close) - 1 AS b, label / close - 1 AS y
    FROM lagged WHERE c2 IS NOT NULL AND label IS NOT NULL),
moments AS (
    SELECT avg(a) AS ma, avg(b) AS mb, avg(y) AS my, var_pop(a) AS aa, var_pop(b) AS bb, covar_pop(a, b) AS ab,
           covar_pop(a, y) AS ay, covar_pop(b, y) AS byy
    FROM series WHERE label_date <= DATE '2025-11-30' HAVING count(*) > 0),
model AS (
    SELECT *, (ay * bb - byy * ab) / (aa * bb - ab * ab) AS ka, (byy * aa - ay * ab) / (aa * bb - ab * ab) AS kb
    FROM moments)
SELECT symbol, trading_date, label_date, close, label, close * (1 + my + ka * (a - ma) + kb * (b - mb)) AS prediction
FROM series, model WHERE label_date > DATE '2025-11-30'
