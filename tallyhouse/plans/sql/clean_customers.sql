-- Customer rows with their location in comparable spelling, and their load time.
SELECT
    customer_id,
    customer_unique_id,
    customer_zip_code_prefix AS zip_code_prefix,
    upper(trim(customer_city, ' ')) AS city,
    upper(trim(customer_state, ' ')) AS state,
    _load_ts AS load_ts
FROM raw_customers
