-- Typed review rows that have an id, with their load time.
SELECT
    review_id,
    order_id,
    read_whole(review_score) AS review_score,
    coalesce(regexp_matches(review_comment_message, '[^ ]'), false) AS has_comment,
    read_time(review_creation_date) AS review_creation_ts,
    _load_ts AS load_ts
FROM raw_reviews
WHERE review_id IS NOT NULL
