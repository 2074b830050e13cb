-- Counts and extremes of each bronze text column, those of empty tables included.
WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS uses
    FROM bronze_cells
)
SELECT
    table_name,
    column_name,
    count(uses) AS row_count,
    count(uses) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count,
    first(value ORDER BY uses DESC, value) AS top_value,
    coalesce(max(uses), 0) AS top_count,
    max(length(value)) AS max_length
FROM bronze_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
