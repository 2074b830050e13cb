-- The text columns of the bronze tables.
SELECT table_name, column_name, ordinal_position
FROM information_schema.columns
WHERE starts_with(table_name, 'raw_') AND NOT starts_with(column_name, '_')
