-- One row per seller and unbroken stretch of loads with the same city and state.
WITH seen AS (
    SELECT DISTINCT ON (seller_id, _load_ts)
        seller_id,
        upper(trim(seller_state, ' ')) AS seller_state,
        upper(trim(seller_city, ' ')) AS seller_city,
        seller_zip_code_prefix,
        _load_ts AS dw_start_ts
    FROM raw_sellers
    ORDER BY 2, 3, 4
), begun AS (
    SELECT *
    FROM seen
    QUALIFY lag([seller_city, seller_state]) OVER (PARTITION BY seller_id ORDER BY dw_start_ts)
        IS DISTINCT FROM [seller_city, seller_state]
)
SELECT
    *,
    lead(dw_start_ts) OVER (PARTITION BY seller_id ORDER BY dw_start_ts) AS dw_end_ts,
    dw_end_ts IS NULL AS is_current
FROM begun
