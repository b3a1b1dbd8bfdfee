-- The product with the largest total revenue; the smaller id wins a tie.
SELECT product_id, coalesce(sum(revenue), 0.0) AS revenue FROM sales_log
WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY revenue DESC, product_id LIMIT 1
