-- The ids that rows point to but no parent row has.
WITH orphans (table_name, column_name, missing_id, loaded) AS (
    SELECT 'raw_order_items', 'order_id', order_id, _load_ts
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_payments', 'order_id', order_id, _load_ts
    FROM raw_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_reviews', 'order_id', order_id, _load_ts
    FROM raw_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', product_id, _load_ts
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', seller_id, _load_ts
    FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL
    SELECT 'raw_orders', 'customer_id', customer_id, _load_ts
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
)
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(loaded) AS first_load_ts
FROM orphans
GROUP BY ALL
