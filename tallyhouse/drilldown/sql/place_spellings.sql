-- The number of raw spellings of each customer location.
SELECT
    upper(trim(customer_state, ' ')) AS state,
    upper(trim(customer_city, ' ')) AS city,
    count(DISTINCT [customer_state, customer_city]) AS spelling_count
FROM raw_customers
GROUP BY ALL
