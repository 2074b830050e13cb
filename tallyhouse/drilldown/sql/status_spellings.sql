-- Raw statuses with the status that they count as.
SELECT spelling, lower(trim(spelling, ' ')) AS order_status, count(*) AS row_count
FROM (SELECT order_status AS spelling FROM raw_orders)
GROUP BY ALL
