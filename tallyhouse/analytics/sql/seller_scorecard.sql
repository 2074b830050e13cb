-- Each seller's delivered orders and their reviews, each counted once.
WITH parcels AS (
    SELECT seller_id, order_id, is_late, sum(total_value) AS value
    FROM delivered_lines
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
), sales AS (
    SELECT
        seller_id,
        count(*) AS delivered_orders,
        count(*) FILTER (is_late) AS late_orders,
        100 * count(*) FILTER (is_late) / count(*) AS late_order_pct,
        sum(value) AS revenue
    FROM parcels
    GROUP BY ALL
), ratings AS (
    SELECT seller_id, count(review_id) AS review_count, avg(review_score) AS avg_review
    FROM parcels
    LEFT JOIN fact_reviews USING (order_id)
    GROUP BY ALL
)
SELECT * FROM sales JOIN ratings USING (seller_id)
