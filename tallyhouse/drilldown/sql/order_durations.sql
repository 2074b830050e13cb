-- Days from each purchase to its approval and its delivery.
SELECT
    order_id,
    date_diff('second', purchase_ts, approved_ts) / 86400 AS days_to_approve,
    date_diff('second', purchase_ts, delivered_ts) / 86400 AS days_to_deliver
FROM orders_upsert
