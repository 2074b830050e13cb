-- Delivery times from each seller state to each customer state.
WITH sellers AS (
    SELECT DISTINCT ON (seller_id) seller_id, upper(trim(seller_state, ' ')) AS origin
    FROM raw_sellers
    ORDER BY _load_ts DESC, origin
), trips AS (
    SELECT DISTINCT
        order_id,
        origin AS seller_state,
        state AS customer_state,
        is_late,
        date_diff('second', purchase_ts, delivered_ts) / 86400 AS days
    FROM delivered_lines
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN (SELECT * FROM dim_customers WHERE is_current) USING (customer_id)
    WHERE days IS NOT NULL
)
SELECT
    seller_state,
    customer_state,
    count(*) AS order_count,
    count(*) FILTER (is_late) AS late_orders,
    avg(days) AS avg_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM trips
GROUP BY ALL
