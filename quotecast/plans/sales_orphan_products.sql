-- Sales of non-null product ids that no product row has.
SELECT product_id, count(*), sum(quantity_sold), sum(revenue) FROM sales_log
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
