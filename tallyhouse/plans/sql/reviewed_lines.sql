-- Every line paired with every row of its order and with every review of that order, if any.
SELECT *
FROM fact_order_items
JOIN fact_orders USING (order_id)
LEFT JOIN fact_reviews USING (order_id)
