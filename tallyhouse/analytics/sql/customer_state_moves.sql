-- Consecutive versions of a customer, by the states that they name.
WITH moves AS (
    SELECT
        customer_id,
        lag(state) OVER versions AS from_state,
        state AS to_state,
        row_number() OVER (PARTITION BY customer_id, city, state ORDER BY dw_start_ts) > 1
            AS is_return,
        date_diff('microsecond', lag(dw_start_ts) OVER versions, dw_start_ts) / 86400e6 AS stay_days
    FROM dim_customers
    WHERE customer_id IS NOT NULL
    WINDOW versions AS (PARTITION BY customer_id ORDER BY dw_start_ts)
)
SELECT
    from_state,
    to_state,
    count(*) AS move_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (is_return) AS return_count,
    avg(stay_days) AS avg_stay_days
FROM moves
WHERE stay_days IS NOT NULL
GROUP BY ALL
