-- Each landed file, whether its header is its bronze table's columns, and which file it repeats.
WITH landed AS (
    SELECT
        file_path,
        min(landed_at) AS landed_at,
        count(*) FILTER (record_no > 1) AS record_count,
        max(replace(record_text, '"', '')) FILTER (record_no = 1) AS header,
        list((record_no, record_text) ORDER BY record_no) AS content
    FROM landing_records
    GROUP BY file_path
), layouts AS (
    SELECT table_name[5:] AS feed, string_agg(column_name, ',' ORDER BY ordinal_position) AS header
    FROM bronze_columns
    GROUP BY table_name
)
SELECT
    file_path,
    landed_at,
    record_count,
    coalesce(landed.header = layouts.header, false) AS header_ok,
    CASE WHEN record_count > 0 THEN nullif(first(file_path) OVER copies, file_path) END AS copy_of
FROM landed
LEFT JOIN layouts ON starts_with(file_path, feed || '/')
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, file_path)
