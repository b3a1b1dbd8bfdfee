-- Total quantity per calendar month.
SELECT date_trunc('month', sale_date)::DATE, coalesce(sum(quantity_sold), 0.0)
FROM sales_log WHERE sale_date IS NOT NULL GROUP BY 1
