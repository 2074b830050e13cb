-- One typed row per order row that has an id.
SELECT * EXCLUDE (load_ts) FROM clean_orders
