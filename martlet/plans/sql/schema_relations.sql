SELECT * FROM (VALUES ('cafe_customers', 'table'), ('cafe_orders', 'table'), ('dim_customers', 'table'), ('fact_sales', 'table'), ('raw_cafe_customers', 'table'), ('raw_cafe_orders', 'table'), ('refined_orders', 'table'), ('sales_summary', 'table'), ('shop_orders', 'table'), ('staging_orders', 'view'), ('stg_cafe_customers', 'table'), ('stg_cafe_orders', 'table')) AS t(relation_name, kind)
