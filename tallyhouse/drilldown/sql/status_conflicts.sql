-- Order rows whose status and delivery time disagree.
SELECT order_id, order_status, delivered_ts
FROM fact_orders
WHERE (order_status = 'delivered') = (delivered_ts IS NULL)
