-- The daily report on a full calendar, with rolling sums and rolling distinct customers.
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS order_date
    FROM rpt_daily_revenue
), series AS (
    SELECT order_date::DATE AS order_date, coalesce(gross_revenue, 0) AS revenue
    FROM days
    LEFT JOIN rpt_daily_revenue USING (order_date)
)
SELECT
    *,
    sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING) AS revenue_28d,
    sum(revenue) OVER (ORDER BY order_date) AS revenue_to_date,
    (
        SELECT count(DISTINCT customer_id)
        FROM fact_orders
        SEMI JOIN fact_order_items USING (order_id)
        WHERE order_status = 'delivered'
            AND purchase_ts::DATE BETWEEN order_date - 27 AND order_date
    ) AS customers_28d
FROM series
