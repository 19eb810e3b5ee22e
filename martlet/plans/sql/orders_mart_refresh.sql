SELECT customer_id, customer_name, count(order_id) AS total_orders, CAST(sum(amount) AS BIGINT) AS total_spent
FROM (SELECT order_id, customer_name, customer_id, CAST(order_date AS DATE) AS order_date, amount, lower(status) AS status FROM shop_orders WHERE amount IS NOT NULL) s WHERE status = 'completed'
GROUP BY customer_id, customer_name
