-- All orders by purchase time.
SELECT purchase_ts, order_id, customer_id FROM orders_upsert ORDER BY ALL
