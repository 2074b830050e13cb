-- Charges and payments in one list.
SELECT order_id, 'charge' AS entry, total_value AS amount FROM fact_order_items
UNION ALL
SELECT order_id, 'payment', payment_value FROM fact_payments
