-- Each payment's value per installment.
SELECT
    order_id,
    payment_sequential,
    round((payment_value / nullif(payment_installments, 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS installment_value
FROM fact_payments
