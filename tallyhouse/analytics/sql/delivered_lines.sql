-- Every line of an order whose latest status is delivered, with that order and its category.
SELECT
    line.*,
    sale.* EXCLUDE (order_id),
    date_trunc('month', purchase_ts)::DATE AS order_month,
    category_name_en AS category
FROM fact_order_items AS line
JOIN orders_upsert AS sale USING (order_id)
LEFT JOIN dim_products USING (product_id)
WHERE order_status = 'delivered'
