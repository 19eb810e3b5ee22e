WITH fact AS (SELECT customer_id, store_location, count(*) AS total_orders, sum(amount) AS total_revenue, avg(amount) AS avg_order_value
FROM (SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, lower(store_location) AS store_location, CAST(amount AS DOUBLE) AS amount, status FROM cafe_orders) o WHERE status = 'completed' GROUP BY customer_id, store_location)
SELECT store_location AS x, total_revenue AS y, 'nominal' AS x_role, 'quantitative' AS y_role, customer_id, total_orders, avg_order_value FROM fact
