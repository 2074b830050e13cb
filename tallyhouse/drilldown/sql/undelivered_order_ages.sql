-- The age on 1 January 2025 of each order without a delivery time.
SELECT order_id, order_status, DATE '2025-01-01' - purchase_ts::DATE AS age_days
FROM orders_upsert
WHERE delivered_ts IS NULL
