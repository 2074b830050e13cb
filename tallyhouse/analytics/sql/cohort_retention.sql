-- People by the month of their first purchase and the months since.
WITH bought AS (
    SELECT
        customer_unique_id AS person,
        date_trunc('month', purchase_ts)::DATE AS month,
        date_trunc('month', min(purchase_ts) OVER (PARTITION BY customer_unique_id))::DATE
            AS cohort_month
    FROM orders_upsert
    JOIN dim_customers USING (customer_id)
    WHERE is_current AND purchase_ts IS NOT NULL AND customer_unique_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM bought GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month) AS months_since,
    count(DISTINCT person) AS active_people,
    count(*) AS order_count,
    cohort_size,
    count(DISTINCT person) / cohort_size AS retention
FROM bought
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
