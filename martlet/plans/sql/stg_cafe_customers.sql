SELECT customer_id, customer_name, region, CAST(join_date AS DATE) AS join_date, loyalty_points FROM cafe_customers
