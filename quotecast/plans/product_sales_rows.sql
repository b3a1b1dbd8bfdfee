-- All sales rows of product 100.
SELECT * FROM sales_log WHERE product_id = 100
