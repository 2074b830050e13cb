-- Each order's promised and actual delivery.
SELECT order_id, estimated_delivery_ts, delivered_ts, delivery_delay_days, is_late
FROM orders_upsert
