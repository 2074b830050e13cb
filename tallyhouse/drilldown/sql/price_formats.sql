-- Prices by the pattern of their digits.
SELECT
    regexp_replace(price, '\d', '9', 'g') AS format,
    count(*) AS row_count,
    count(read_number(price)) AS readable_count,
    min(read_number(price)) AS lowest,
    max(read_number(price)) AS highest
FROM raw_order_items
GROUP BY ALL
