-- The rows loaded, and the runs failed, since each silver task last succeeded.
WITH tasks (task_name, table_name) AS (
    VALUES
        ('t_fact_orders', 'raw_orders'), ('t_fact_items', 'raw_order_items'),
        ('t_fact_payments', 'raw_payments'), ('t_fact_reviews', 'raw_reviews'),
        ('t_dim_customers', 'raw_customers'), ('t_dim_products', 'raw_products')
), loads (source, loaded) AS (
    SELECT 'raw_orders', _load_ts FROM raw_orders
    UNION ALL SELECT 'raw_order_items', _load_ts FROM raw_order_items
    UNION ALL SELECT 'raw_payments', _load_ts FROM raw_payments
    UNION ALL SELECT 'raw_reviews', _load_ts FROM raw_reviews
    UNION ALL SELECT 'raw_customers', _load_ts FROM raw_customers
    UNION ALL SELECT 'raw_products', _load_ts FROM raw_products
), positions AS (
    SELECT task_name, table_name, max(scheduled_time) AS last_success
    FROM tasks
    LEFT JOIN task_runs ON name = task_name AND state = 'SUCCEEDED'
    GROUP BY ALL
)
SELECT
    positions.*,
    count(loaded) AS pending_rows,
    min(loaded) AS oldest_pending,
    (
        SELECT count(*)
        FROM task_runs
        WHERE name = task_name AND state = 'FAILED'
            AND coalesce(scheduled_time > last_success, true)
    ) AS failed_runs
FROM positions
LEFT JOIN loads ON source = table_name AND coalesce(loaded > last_success, true)
GROUP BY task_name, table_name, last_success
