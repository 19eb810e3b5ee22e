SELECT * FROM cafe_customers
