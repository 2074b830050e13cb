-- Orders by purchase month and status.
SELECT date_trunc('month', purchase_ts)::DATE AS order_month, order_status, count(*) AS order_count
FROM orders_upsert
GROUP BY ALL
