-- Each order with the scores that it was given.
SELECT order_id, review_score, nullif(count(review_id), 0) AS review_count
FROM orders_upsert
LEFT JOIN fact_reviews USING (order_id)
GROUP BY ALL
