WITH regions AS (SELECT customer_id, min(region) AS region FROM cafe_customers WHERE region IS NOT NULL GROUP BY 1),
sold AS (
  SELECT date_trunc('month', order_date::DATE)::DATE AS month, lower(store_location) AS store_location, region, amount, o.customer_id
  FROM cafe_orders o LEFT JOIN regions r ON o.customer_id = r.customer_id WHERE status = 'completed'
)
SELECT month, store_location, region, grouping(month) = 1 AS all_months, grouping(store_location) = 1 AS all_stores,
  grouping(region) = 1 AS all_regions, count(*) AS orders, sum(amount) AS revenue, count(DISTINCT customer_id) AS customers
FROM sold GROUP BY CUBE (month, store_location, region)
