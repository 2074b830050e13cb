-- The keys that more than one bronze row holds.
WITH keyed (table_name, key_id, key_no, content, loaded) AS (
    SELECT 'raw_orders', order_id, NULL, [*COLUMNS(* EXCLUDE _load_ts)], _load_ts FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', order_id, order_item_id, [*COLUMNS(* EXCLUDE _load_ts)], _load_ts
    FROM raw_order_items WHERE order_item_id IS NOT NULL
    UNION ALL
    SELECT 'raw_payments', order_id, payment_sequential, [*COLUMNS(* EXCLUDE _load_ts)], _load_ts
    FROM raw_payments WHERE payment_sequential IS NOT NULL
    UNION ALL
    SELECT 'raw_reviews', review_id, NULL, [*COLUMNS(* EXCLUDE _load_ts)], _load_ts FROM raw_reviews
    UNION ALL
    SELECT 'raw_products', product_id, NULL, [*COLUMNS(* EXCLUDE _load_ts)], _load_ts
    FROM raw_products
    UNION ALL
    SELECT 'raw_sellers', seller_id, NULL, [*COLUMNS(* EXCLUDE _load_ts)], _load_ts FROM raw_sellers
)
SELECT
    table_name,
    key_id,
    key_no,
    count(*) AS row_count,
    count(DISTINCT content) AS version_count,
    count(DISTINCT loaded) AS load_count
FROM keyed
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
