-- Typed order rows that have an id, with their lateness and load time.
SELECT
    order_id,
    customer_id,
    lower(trim(order_status, ' ')) AS order_status,
    read_time(order_purchase_timestamp) AS purchase_ts,
    read_time(order_approved_at) AS approved_ts,
    read_time(order_delivered_customer_date) AS delivered_ts,
    read_time(order_estimated_delivery_date) AS estimated_delivery_ts,
    date_diff('second', estimated_delivery_ts, delivered_ts) / 86400 AS delivery_delay_days,
    coalesce(delivery_delay_days > 0, false) AS is_late,
    _load_ts AS load_ts
FROM raw_orders
WHERE order_id IS NOT NULL
