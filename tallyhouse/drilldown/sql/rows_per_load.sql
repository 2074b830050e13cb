-- The size of each load. Every column of a table has one cell per row.
SELECT DISTINCT table_name, _load_ts AS load_ts, count(*) AS row_count
FROM bronze_cells
GROUP BY table_name, _load_ts, column_name
