-- The size of each main bronze table.
UNPIVOT (
    SELECT
        (SELECT count(*) FROM raw_orders) AS raw_orders,
        (SELECT count(*) FROM raw_order_items) AS raw_order_items,
        (SELECT count(*) FROM raw_customers) AS raw_customers,
        (SELECT count(*) FROM raw_products) AS raw_products,
        (SELECT count(*) FROM raw_payments) AS raw_payments,
        (SELECT count(*) FROM raw_reviews) AS raw_reviews,
        (SELECT count(*) FROM raw_sellers) AS raw_sellers
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
