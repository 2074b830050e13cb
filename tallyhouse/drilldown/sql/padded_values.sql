-- The values that trimming changes or empties.
SELECT
    column_name,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count
FROM (VALUES ('order_status'), ('customer_city'), ('customer_state'), ('review_comment_message'))
    AS trimmed (column_name)
LEFT JOIN bronze_cells USING (column_name)
GROUP BY ALL
