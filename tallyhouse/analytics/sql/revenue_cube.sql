-- Delivered lines by every subset of month, customer state and category.
SELECT
    grouping(order_month, state, category) AS rollup_level,
    order_month,
    state,
    category,
    count(*) AS item_count,
    count(DISTINCT order_id) AS total_orders,
    sum(total_value) AS revenue
FROM delivered_lines
LEFT JOIN (SELECT * FROM dim_customers WHERE is_current) USING (customer_id)
GROUP BY CUBE (order_month, state, category)
HAVING count(*) > 0
