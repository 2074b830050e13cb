-- Customers by their segment on 1 July 2024 and on 1 January 2025.
WITH segments AS (
    SELECT customer_id, as_of, segment_of(buyer) AS segment
    FROM (
        SELECT
            customer_id,
            as_of,
            count(DISTINCT order_id) AS frequency,
            round(exact_sum(total_value), 2) AS monetary,
            as_of - max(purchase_ts)::DATE AS recency_days
        FROM customer_lines
        JOIN (VALUES (DATE '2024-07-01'), (DATE '2025-01-01')) AS dates (as_of)
            ON purchase_ts < as_of
        GROUP BY customer_id, as_of
    ) AS buyer
), flows AS (
    SELECT
        coalesce(earlier.segment, 'New') AS from_segment,
        later.segment AS to_segment,
        count(*) AS customer_count
    FROM (SELECT * FROM segments WHERE as_of = DATE '2025-01-01') AS later
    LEFT JOIN (SELECT * FROM segments WHERE as_of = DATE '2024-07-01') AS earlier
        USING (customer_id)
    GROUP BY ALL
)
SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY from_segment) AS from_share
FROM flows
