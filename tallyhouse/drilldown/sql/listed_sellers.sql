-- Every seller row.
SELECT * FROM raw_sellers
