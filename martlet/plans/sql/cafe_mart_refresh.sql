WITH fact AS (SELECT customer_id, store_location, count(*) AS total_orders, sum(amount) AS total_revenue, avg(amount) AS avg_order_value
FROM (SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, lower(store_location) AS store_location, CAST(amount AS DOUBLE) AS amount, status FROM cafe_orders) o WHERE status = 'completed' GROUP BY customer_id, store_location)
SELECT c.customer_id, c.customer_name, c.region, c.loyalty_points, sum(f.total_revenue) AS total_spent
FROM cafe_customers c LEFT JOIN fact f ON c.customer_id = f.customer_id
GROUP BY c.customer_id, c.customer_name, c.region, c.loyalty_points
