-- Late and timely orders by purchase month.
SELECT
    date_trunc('month', purchase_ts)::DATE AS order_month,
    count(*) FILTER (delivered_ts > estimated_delivery_ts) AS late_orders,
    count(*) FILTER (delivered_ts <= estimated_delivery_ts) AS timely_orders
FROM orders_upsert
GROUP BY ALL
