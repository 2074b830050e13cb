-- The customer segments, by person.
SELECT *, segment_of(buyer) AS segment
FROM (
    SELECT
        customer_unique_id,
        count(DISTINCT customer_id) AS account_count,
        count(DISTINCT order_id) AS frequency,
        round(exact_sum(total_value), 2)::DOUBLE AS monetary,
        DATE '2025-01-01' - max(purchase_ts)::DATE AS recency_days
    FROM customer_lines
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
) AS buyer
