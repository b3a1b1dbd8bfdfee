-- Total revenue per stored product name over the sales-to-products join.
SELECT p.product_name, coalesce(sum(s.revenue), 0.0)
FROM sales_log s JOIN products p ON s.product_id = p.product_id
WHERE p.product_name IS NOT NULL GROUP BY p.product_name
