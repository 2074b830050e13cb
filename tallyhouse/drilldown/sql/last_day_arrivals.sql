-- The rows loaded in the 24 hours up to 02:00 on 1 January 2025.
SELECT
    table_name,
    sum(if(load_ts BETWEEN '2024-12-31 02:00:00' AND '2025-01-01 02:00:00', row_count, 0))::BIGINT
        AS row_count
FROM rows_per_load
GROUP BY ALL
