-- Every cleaned review row.
SELECT * RENAME (load_ts AS _load_ts) FROM clean_reviews
