-- Total revenue per non-null product id; 0.0 when every revenue is null.
SELECT product_id, coalesce(sum(revenue), 0.0) FROM sales_log
WHERE product_id IS NOT NULL GROUP BY product_id
