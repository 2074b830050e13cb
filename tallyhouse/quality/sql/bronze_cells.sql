-- Every text value in bronze, nulls included, with the first column of its row.
SELECT 'raw_orders' AS table_name, * FROM (SELECT #1 AS row_id, * FROM raw_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, _load_ts))))
UNION ALL
SELECT 'raw_order_items', * FROM (SELECT #1 AS row_id, * FROM raw_order_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, _load_ts))))
UNION ALL
SELECT 'raw_customers', * FROM (SELECT #1 AS row_id, * FROM raw_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, _load_ts))))
UNION ALL
SELECT 'raw_products', * FROM (SELECT #1 AS row_id, * FROM raw_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, _load_ts))))
UNION ALL
SELECT 'raw_payments', * FROM (SELECT #1 AS row_id, * FROM raw_payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, _load_ts))))
UNION ALL
SELECT 'raw_reviews', * FROM (SELECT #1 AS row_id, * FROM raw_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, _load_ts))))
UNION ALL
SELECT 'raw_sellers', * FROM (SELECT #1 AS row_id, * FROM raw_sellers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, _load_ts))))
UNION ALL
SELECT 'raw_category_translation', * FROM (SELECT #1 AS row_id, * FROM raw_category_translation)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, _load_ts))))
