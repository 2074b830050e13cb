-- Every cleaned customer row.
SELECT * RENAME (load_ts AS _load_ts) FROM clean_customers
