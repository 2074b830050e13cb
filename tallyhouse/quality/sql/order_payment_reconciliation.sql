-- What each order's lines cost against what was paid for it.
WITH bills AS (
    SELECT order_id, round(coalesce(exact_sum(total_value), 0), 2) AS owed
    FROM fact_order_items
    WHERE order_id IS NOT NULL
    GROUP BY ALL
), receipts AS (
    SELECT order_id, round(coalesce(exact_sum(payment_value), 0), 2) AS received
    FROM fact_payments
    GROUP BY ALL
)
SELECT
    order_id,
    coalesce(owed, 0)::DOUBLE AS billed,
    coalesce(received, 0)::DOUBLE AS paid,
    (coalesce(received, 0) - coalesce(owed, 0))::DOUBLE AS difference,
    CASE
        WHEN owed IS NULL THEN 'no_items'
        WHEN received IS NULL THEN 'no_payment'
        WHEN received = owed THEN 'matched'
        WHEN received > owed THEN 'overpaid'
        ELSE 'underpaid'
    END AS status
FROM bills
FULL JOIN receipts USING (order_id)
