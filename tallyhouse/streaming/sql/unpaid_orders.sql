-- The orders whose seven days have passed without a payment being loaded.
WITH purchased AS (
    SELECT order_id, min(purchase_ts) AS purchase_ts FROM fact_orders GROUP BY ALL
), paid AS (
    SELECT order_id, min(_load_ts) AS first_payment_ts FROM raw_payments GROUP BY ALL
), loads AS (
    SELECT _load_ts FROM raw_orders UNION ALL SELECT _load_ts FROM raw_payments
)
SELECT *
FROM purchased
LEFT JOIN paid USING (order_id)
WHERE purchase_ts + INTERVAL 7 DAYS <= (SELECT max(_load_ts) FROM loads)
    AND coalesce(first_payment_ts > purchase_ts + INTERVAL 7 DAYS, true)
