SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, lower(store_location) AS store_location, CAST(amount AS DOUBLE) AS amount, status FROM cafe_orders
