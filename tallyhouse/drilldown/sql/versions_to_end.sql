-- The versions of customers who have moved, ended at 02:00 on 1 January 2025.
SELECT
    * EXCLUDE (dw_start_ts),
    false AS is_current,
    dw_start_ts,
    TIMESTAMP '2025-01-01 02:00:00' AS dw_end_ts
FROM pending_moves
