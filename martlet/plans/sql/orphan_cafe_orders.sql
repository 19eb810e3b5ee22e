SELECT customer_id, count(*) AS orders, sum(CASE WHEN status = 'completed' THEN amount END) AS completed_revenue
FROM cafe_orders WHERE customer_id NOT IN (SELECT customer_id FROM cafe_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
