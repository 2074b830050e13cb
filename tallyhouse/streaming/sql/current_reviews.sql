-- Each review as it was last sent, with how often it was sent.
SELECT DISTINCT ON (review_id) *, count(*) OVER (PARTITION BY review_id) AS times_sent
FROM clean_reviews
ORDER BY load_ts DESC, order_id, review_score, has_comment, review_creation_ts
