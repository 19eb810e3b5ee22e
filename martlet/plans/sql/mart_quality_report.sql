WITH stg AS (SELECT order_id, customer_name, customer_id, CAST(order_date AS DATE) AS order_date, amount, lower(status) AS status FROM shop_orders WHERE amount IS NOT NULL),
refined AS (SELECT * FROM stg WHERE status = 'completed'),
summary AS (SELECT customer_id, customer_name, sum(amount) AS total_spent FROM refined GROUP BY 1, 2),
c AS (
  SELECT 'staging_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name,
         (SELECT count(*) FROM stg WHERE order_id IS NULL) AS failures
  UNION ALL
  SELECT 'staging_orders', 'order_id', 'unique',
         (SELECT count(*) FROM (SELECT order_id FROM stg WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'sales_summary', 'total_spent', 'not_null', (SELECT count(*) FROM summary WHERE total_spent IS NULL)
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c
UNION ALL
SELECT 'refined_orders', 'status', 'not_null', CAST(NULL AS BIGINT), 'error'
