-- Row counts of product 100 in sales, products, their join and the distinct join.
WITH j AS (SELECT s.sale_date, s.product_id, s.quantity_sold, s.revenue, p.product_name
           FROM sales_log s JOIN products p ON s.product_id = p.product_id WHERE s.product_id = 100)
SELECT 100::BIGINT,
       (SELECT count(*) FROM sales_log WHERE product_id = 100),
       (SELECT count(*) FROM products WHERE product_id = 100),
       (SELECT count(*) FROM j),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM j))
