-- The order rows of each status that have each time.
SELECT
    order_status,
    count(*) AS row_count,
    count(purchase_ts) AS with_purchase_ts,
    count(approved_ts) AS with_approved_ts,
    count(delivered_ts) AS with_delivered_ts,
    count(estimated_delivery_ts) AS with_estimated_delivery_ts
FROM fact_orders
GROUP BY ALL
