SELECT order_id, customer_id, customer_name, order_date, amount FROM (SELECT order_id, customer_name, customer_id, CAST(order_date AS DATE) AS order_date, amount, lower(status) AS status FROM shop_orders WHERE amount IS NOT NULL) s WHERE status = 'completed'
