-- Rows by the days from their order's purchase to their load.
WITH purchased AS (
    SELECT order_id, min(purchase_ts)::DATE AS day FROM fact_orders GROUP BY ALL
), arrivals (table_name, order_id, loaded) AS (
    SELECT 'raw_orders', order_id, _load_ts FROM raw_orders
    UNION ALL SELECT 'raw_order_items', order_id, _load_ts FROM raw_order_items
    UNION ALL SELECT 'raw_payments', order_id, _load_ts FROM raw_payments
    UNION ALL SELECT 'raw_reviews', order_id, _load_ts FROM raw_reviews
), lags AS (
    SELECT table_name, loaded::DATE - day AS lag_days, count(*) AS row_count, count(day) AS dated
    FROM arrivals
    LEFT JOIN purchased USING (order_id)
    GROUP BY ALL
)
SELECT
    table_name,
    lag_days,
    row_count,
    CASE WHEN lag_days IS NOT NULL THEN
        sum(dated) OVER (PARTITION BY table_name ORDER BY lag_days)
        / sum(dated) OVER (PARTITION BY table_name)
    END AS cumulative_share
FROM lags
