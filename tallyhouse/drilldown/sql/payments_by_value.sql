-- All payments by falling value.
SELECT * FROM fact_payments ORDER BY payment_value DESC NULLS FIRST, order_id
