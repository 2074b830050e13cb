-- What became of the rows of each bronze table that feeds silver.
WITH bronze (table_name, bronze_rows, filtered_rows) AS (
    SELECT 'fact_orders', count(*), count(*) - count(order_id) FROM raw_orders
    UNION ALL
    SELECT 'fact_order_items', count(*), count(*) - count(*) FILTER (read_number(price) > 0)
    FROM raw_order_items
    UNION ALL SELECT 'fact_payments', count(*), count(*) - count(order_id) FROM raw_payments
    UNION ALL SELECT 'fact_reviews', count(*), count(*) - count(review_id) FROM raw_reviews
    UNION ALL SELECT 'dim_customers', count(*), 0 FROM raw_customers
    UNION ALL SELECT 'dim_products', count(*), 0 FROM raw_products
), silver (table_name, silver_rows) AS (
    SELECT 'fact_orders', count(*) FROM fact_orders
    UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
    UNION ALL SELECT 'fact_payments', count(*) FROM fact_payments
    UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews
    UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
)
SELECT bronze.*, bronze_rows - filtered_rows - silver_rows AS collapsed_rows, silver_rows
FROM bronze
JOIN silver USING (table_name)
