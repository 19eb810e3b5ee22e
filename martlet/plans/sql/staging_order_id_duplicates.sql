SELECT order_id, count(*) AS row_count FROM (SELECT order_id, customer_name, customer_id, CAST(order_date AS DATE) AS order_date, amount, lower(status) AS status FROM shop_orders WHERE amount IS NOT NULL) s WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
