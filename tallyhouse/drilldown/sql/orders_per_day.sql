-- Orders by purchase day.
SELECT purchase_ts::DATE::TIMESTAMP AS order_date, count(*) AS order_count
FROM orders_upsert
GROUP BY ALL
