-- The versions current on 1 July 2024 of the customers who have moved since.
SELECT DISTINCT ON (customer_id) * EXCLUDE (is_current, dw_end_ts)
FROM dim_customers AS version
SEMI JOIN customer_merge_actions AS merged
    ON merged.customer_id IS NOT DISTINCT FROM version.customer_id AND action = 'moved'
WHERE dw_start_ts < TIMESTAMP '2024-07-01'
ORDER BY dw_start_ts DESC
