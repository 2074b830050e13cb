-- All payments by method.
SELECT
    payment_type,
    count(DISTINCT order_id) AS order_count,
    round(exact_sum(payment_value), 2)::DOUBLE AS total_value,
    round(exact_mean(payment_installments), 1)::DOUBLE AS avg_installments,
    round(exact_mean(payment_value), 2)::DOUBLE AS avg_payment
FROM fact_payments
GROUP BY ALL
