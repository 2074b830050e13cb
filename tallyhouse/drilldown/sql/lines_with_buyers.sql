-- Each line with its order and its customer's current state.
SELECT order_id, order_item_id, total_value, order_status, customer_id, state
FROM fact_order_items
JOIN orders_upsert USING (order_id)
JOIN dim_customers USING (customer_id)
WHERE is_current
