-- The reviewed lines of each seller, once for every bronze row of that seller.
SELECT
    seller_id,
    seller_city,
    seller_state,
    count(DISTINCT order_id) AS orders_fulfilled,
    round(exact_sum(total_value), 2)::DOUBLE AS total_revenue,
    round(exact_mean(review_score), 2)::DOUBLE AS avg_review,
    count(*) FILTER (is_late) AS late_deliveries
FROM reviewed_lines
JOIN raw_sellers USING (seller_id)
GROUP BY ALL
