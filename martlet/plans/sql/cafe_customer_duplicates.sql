WITH r AS (SELECT customer_id, customer_name, region, join_date, loyalty_points, count(*) AS n FROM cafe_customers GROUP BY ALL)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows FROM r GROUP BY customer_id HAVING sum(n) >= 2
