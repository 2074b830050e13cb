-- Each seller as it was last sent.
SELECT DISTINCT ON (seller_id) * EXCLUDE (_load_ts)
FROM (
    SELECT
        seller_id,
        upper(trim(seller_state, ' ')) AS seller_state,
        upper(trim(seller_city, ' ')) AS seller_city,
        seller_zip_code_prefix,
        _load_ts
    FROM raw_sellers
)
ORDER BY _load_ts DESC, seller_state, seller_city, seller_zip_code_prefix
