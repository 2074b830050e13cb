-- The mean score by review month.
SELECT
    date_trunc('month', review_creation_ts)::DATE AS review_month,
    round(exact_mean(review_score), 2)::DOUBLE AS avg_review_score
FROM fact_reviews
GROUP BY ALL
