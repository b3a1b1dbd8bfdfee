-- Total quantity per month number, all years pooled.
SELECT month(sale_date)::INTEGER, coalesce(sum(quantity_sold), 0.0)
FROM sales_log WHERE sale_date IS NOT NULL GROUP BY 1
