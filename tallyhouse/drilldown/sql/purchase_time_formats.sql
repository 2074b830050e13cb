-- Purchase times by the pattern of their digits.
SELECT
    regexp_replace(order_purchase_timestamp, '\d', '9', 'g') AS format,
    count(*) AS row_count,
    count(read_time(order_purchase_timestamp)) AS readable_count,
    min(read_time(order_purchase_timestamp)) AS lowest,
    max(read_time(order_purchase_timestamp)) AS highest
FROM raw_orders
GROUP BY ALL
