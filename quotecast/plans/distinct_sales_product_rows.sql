-- Distinct rows of the sales-to-products join.
SELECT DISTINCT s.sale_date, s.product_id, s.quantity_sold, s.revenue, p.product_name
FROM sales_log s JOIN products p ON s.product_id = p.product_id
