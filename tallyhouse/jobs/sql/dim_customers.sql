-- One version per customer and stretch of loads with the same city and state.
WITH per_load AS (
    SELECT DISTINCT ON (customer_id, load_ts) *
    FROM clean_customers
    ORDER BY customer_unique_id, zip_code_prefix, city, state
), openings AS (
    SELECT *
    FROM per_load
    WINDOW loads AS (PARTITION BY customer_id ORDER BY load_ts)
    QUALIFY row_number() OVER loads = 1
        OR lag(city) OVER loads IS DISTINCT FROM city
        OR lag(state) OVER loads IS DISTINCT FROM state
)
SELECT
    * EXCLUDE (load_ts),
    lead(load_ts) OVER versions IS NULL AS is_current,
    load_ts AS dw_start_ts,
    lead(load_ts) OVER versions AS dw_end_ts
FROM openings
WINDOW versions AS (PARTITION BY customer_id ORDER BY load_ts)
