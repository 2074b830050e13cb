-- Every line paired with every delivered row of its order, summed up by purchase day.
WITH pairs AS (
    SELECT *, purchase_ts::DATE::TIMESTAMP AS order_date, 100 * is_late::INTEGER AS late_points
    FROM fact_order_items
    JOIN fact_orders USING (order_id)
    WHERE order_status = 'delivered'
)
SELECT
    order_date,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    round(exact_sum(total_value), 2)::DOUBLE AS gross_revenue,
    round(exact_mean(total_value), 2)::DOUBLE AS aov,
    round(exact_mean(late_points), 2)::DOUBLE AS late_delivery_pct
FROM pairs
GROUP BY ALL
