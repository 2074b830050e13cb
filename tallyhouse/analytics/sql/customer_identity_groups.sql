-- Every customer id with all the ids that can be reached from it.
WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id AS account, customer_unique_id AS person
    FROM raw_customers
    WHERE customer_id IS NOT NULL
), reached (customer_id, account) AS (
    SELECT account, account FROM links
    UNION
    SELECT customer_id, onward.account
    FROM reached
    JOIN links USING (account)
    JOIN links AS onward USING (person)
)
SELECT
    customer_id,
    min(account) AS group_id,
    count(DISTINCT account) AS account_count,
    count(DISTINCT person) AS unique_id_count
FROM reached
JOIN links USING (account)
GROUP BY ALL
