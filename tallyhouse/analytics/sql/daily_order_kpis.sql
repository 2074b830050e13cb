-- Daily figures with one weight per delivered order.
SELECT
    purchase_ts::DATE AS order_date,
    count(*) AS total_orders,
    sum(value) AS gross_revenue,
    avg(value) AS avg_order_value,
    median(value) AS median_order_value,
    100 * count(*) FILTER (is_late) / count(*) AS late_order_pct
FROM (
    SELECT order_id, purchase_ts, is_late, sum(total_value) AS value
    FROM delivered_lines
    GROUP BY ALL
)
GROUP BY ALL
