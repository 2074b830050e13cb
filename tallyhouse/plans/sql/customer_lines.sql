-- Every line paired with every row of its order and with that customer's current version.
SELECT *
FROM fact_order_items
JOIN fact_orders USING (order_id)
JOIN dim_customers USING (customer_id)
WHERE is_current
