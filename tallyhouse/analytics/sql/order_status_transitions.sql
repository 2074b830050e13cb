-- Changes of an order's status from one load to a later one.
WITH seen AS (
    SELECT order_id, load_ts, min(order_status) AS status
    FROM clean_orders
    GROUP BY ALL
), begun AS (
    SELECT *
    FROM seen
    QUALIFY lag([status]) OVER (PARTITION BY order_id ORDER BY load_ts) IS DISTINCT FROM [status]
), steps AS (
    SELECT
        status AS from_status,
        lead(status) OVER loads AS to_status,
        date_diff('microsecond', load_ts, lead(load_ts) OVER loads) / 86400e6 AS days
    FROM begun
    WINDOW loads AS (PARTITION BY order_id ORDER BY load_ts)
)
SELECT from_status, to_status, count(*) AS transition_count, avg(days) AS avg_days
FROM steps
WHERE days IS NOT NULL
GROUP BY ALL
