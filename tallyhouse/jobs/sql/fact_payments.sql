-- One typed row per payment that names an order.
SELECT
    order_id,
    read_whole(payment_sequential) AS payment_sequential,
    payment_type,
    read_whole(payment_installments) AS payment_installments,
    read_number(payment_value) AS payment_value
FROM raw_payments
WHERE order_id IS NOT NULL
