-- The largest total quantity of any single product.
SELECT max(q) FROM (SELECT coalesce(sum(quantity_sold), 0.0) AS q FROM sales_log
                    WHERE product_id IS NOT NULL GROUP BY product_id)
