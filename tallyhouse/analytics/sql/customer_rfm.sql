-- Frequency, spend and recency per customer on 1 January 2025.
SELECT
    customer_id,
    city,
    state,
    count(DISTINCT order_id) AS frequency,
    round(exact_sum(total_value), 2)::DOUBLE AS monetary,
    DATE '2025-01-01' - max(purchase_ts)::DATE AS recency_days
FROM customer_lines
GROUP BY ALL
