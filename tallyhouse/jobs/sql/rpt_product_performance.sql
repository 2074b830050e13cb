-- The delivered reviewed lines of each known product.
SELECT
    product_id,
    category_name_en,
    count(DISTINCT order_id) AS total_orders,
    round(exact_sum(price), 2)::DOUBLE AS total_revenue,
    round(exact_mean(price), 2)::DOUBLE AS avg_price,
    round(exact_mean(review_score), 2)::DOUBLE AS avg_review_score,
    count(review_id) AS review_count
FROM reviewed_lines
JOIN dim_products USING (product_id)
WHERE order_status = 'delivered'
GROUP BY ALL
