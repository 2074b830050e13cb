-- The records with the wrong number of commas outside quotes. Splitting a record at its quotes
-- leaves the unquoted parts in the odd positions.
WITH widths (folder, expected_fields) AS (
    VALUES
        ('orders/', 8), ('order_items/', 7), ('customers/', 5), ('products/', 9),
        ('payments/', 5), ('reviews/', 7), ('sellers/', 4), ('category_translation/', 2)
)
SELECT
    file_path,
    record_no,
    record_text,
    expected_fields::BIGINT AS expected_fields,
    len(string_split(array_to_string(string_split(record_text, '"')[1:-1:2], ''), ','))
        AS found_fields
FROM landing_records
JOIN widths ON starts_with(file_path, folder)
WHERE record_no <> 1 AND record_text <> '' AND found_fields <> expected_fields
