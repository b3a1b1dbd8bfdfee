-- Sales rows of every product except 100 and 200; null ids are kept.
SELECT * FROM sales_log WHERE product_id IS NULL OR product_id NOT IN (100, 200)
