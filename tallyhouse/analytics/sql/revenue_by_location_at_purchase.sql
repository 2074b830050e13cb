-- Delivered orders by the customer version valid at the purchase; the first reaches back forever.
WITH homes AS (
    SELECT *, dw_start_ts = min(dw_start_ts) OVER (PARTITION BY customer_id) AS is_first
    FROM dim_customers
)
SELECT
    state,
    city,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (NOT is_current) AS moved_orders,
    sum(total_value) AS revenue
FROM delivered_lines AS line
LEFT JOIN homes
    ON homes.customer_id = line.customer_id
    AND purchase_ts IS NOT NULL
    AND (is_first OR dw_start_ts <= purchase_ts)
    AND (is_current OR dw_end_ts > purchase_ts)
GROUP BY ALL
