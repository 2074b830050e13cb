-- Each order as it was last sent.
SELECT DISTINCT ON (order_id) *
FROM clean_orders
ORDER BY
    load_ts DESC, customer_id, order_status, purchase_ts, approved_ts, delivered_ts,
    estimated_delivery_ts
