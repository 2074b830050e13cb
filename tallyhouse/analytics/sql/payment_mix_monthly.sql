-- Payments by purchase month and method.
WITH mix AS (
    SELECT
        date_trunc('month', purchase_ts)::DATE AS order_month,
        payment_type,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT order_id) FILTER (methods > 1) AS mixed_order_count,
        exact_sum(payment_value) AS total_value,
        avg(payment_installments) AS avg_installments
    FROM (
        SELECT *, count(DISTINCT [payment_type]) OVER (PARTITION BY order_id) AS methods
        FROM fact_payments
    )
    LEFT JOIN orders_upsert USING (order_id)
    GROUP BY ALL
)
SELECT
    * REPLACE (total_value::DOUBLE AS total_value),
    total_value / nullif(sum(total_value) OVER (PARTITION BY order_month), 0) AS value_share
FROM mix
