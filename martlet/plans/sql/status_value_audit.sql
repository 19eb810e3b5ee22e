SELECT 'shop_orders' AS source, status, count(*) AS rows,
       count(*) FILTER (WHERE amount IS NOT NULL AND lower(status) = 'completed') AS counted
FROM shop_orders GROUP BY status
UNION ALL
SELECT 'cafe_orders', status, count(*), count(*) FILTER (WHERE status = 'completed')
FROM cafe_orders GROUP BY status
