-- Reviews by the whole days that their order was late.
SELECT
    ceil(delivery_delay_days)::BIGINT AS delay_days,
    count(*) AS review_count,
    count(DISTINCT order_id) AS order_count,
    count(*) FILTER (has_comment) AS comment_count,
    avg(review_score) AS avg_review_score
FROM fact_reviews
JOIN orders_upsert USING (order_id)
GROUP BY ALL
