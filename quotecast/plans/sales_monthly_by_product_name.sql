-- Quantity and revenue per calendar month and stored product name.
SELECT date_trunc('month', s.sale_date)::DATE, p.product_name,
       coalesce(sum(s.quantity_sold), 0.0), coalesce(sum(s.revenue), 0.0)
FROM sales_log s JOIN products p ON s.product_id = p.product_id
WHERE s.sale_date IS NOT NULL AND p.product_name IS NOT NULL GROUP BY 1, 2
