-- What merging the customers loaded from July 2024 on does to the earlier history.
WITH stored AS (
    SELECT DISTINCT ON (customer_id) *, count(*) OVER (PARTITION BY customer_id) AS held
    FROM dim_customers
    WHERE dw_start_ts < TIMESTAMP '2024-07-01'
    ORDER BY dw_start_ts DESC
), batch AS (
    SELECT DISTINCT ON (customer_id) *
    FROM clean_customers
    WHERE load_ts >= TIMESTAMP '2024-07-01'
    ORDER BY load_ts DESC, customer_unique_id, zip_code_prefix, city, state
)
SELECT
    batch.customer_id,
    CASE
        WHEN held IS NULL THEN 'new'
        WHEN stored.city IS DISTINCT FROM batch.city THEN 'moved'
        WHEN stored.state IS DISTINCT FROM batch.state THEN 'moved'
        ELSE 'unchanged'
    END AS action,
    stored.city AS old_city,
    stored.state AS old_state,
    batch.city AS new_city,
    batch.state AS new_state,
    coalesce(held, 0) + (action <> 'unchanged')::BIGINT AS versions
FROM batch
LEFT JOIN stored ON stored.customer_id IS NOT DISTINCT FROM batch.customer_id
