-- The last row of each new or moved customer, as a version from 02:00 on 1 January 2025.
SELECT DISTINCT ON (customer_id)
    * EXCLUDE (load_ts),
    true AS is_current,
    TIMESTAMP '2025-01-01 02:00:00' AS dw_start_ts,
    NULL::TIMESTAMP AS dw_end_ts
FROM clean_customers AS sent
SEMI JOIN customer_merge_actions AS merged
    ON merged.customer_id IS NOT DISTINCT FROM sent.customer_id AND action <> 'unchanged'
ORDER BY load_ts DESC, customer_unique_id, zip_code_prefix, city, state
