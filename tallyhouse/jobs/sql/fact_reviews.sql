-- Each review as it was last sent.
SELECT DISTINCT ON (review_id) * EXCLUDE (load_ts)
FROM clean_reviews
ORDER BY load_ts DESC, order_id, review_score, has_comment, review_creation_ts
