SELECT * FROM cafe_orders
