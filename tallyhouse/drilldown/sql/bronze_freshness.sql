-- The age of each table's last load at 02:00 on 1 January 2025.
SELECT *, date_diff('microsecond', last_load_ts, checked_at) / 86400e6 AS age_days
FROM (
    SELECT table_name, max(load_ts) AS last_load_ts, TIMESTAMP '2025-01-01 02:00:00' AS checked_at
    FROM rows_per_load
    GROUP BY table_name
)
