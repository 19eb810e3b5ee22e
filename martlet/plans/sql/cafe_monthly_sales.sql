WITH sales AS (
  SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS month, lower(store_location) AS store_location, amount
  FROM cafe_orders WHERE status = 'completed'),
months AS (SELECT month, store_location, count(*) AS orders, sum(amount) AS revenue FROM sales GROUP BY ALL)
SELECT m.month, m.store_location, m.orders, m.revenue, p.revenue AS previous_revenue, m.revenue / nullif(p.revenue, 0) AS ratio
FROM months m LEFT JOIN months p
  ON p.store_location IS NOT DISTINCT FROM m.store_location AND p.month + INTERVAL 1 MONTH = m.month
