-- Every two steps of an order that some row records in the wrong order.
WITH timelines AS (
    SELECT
        order_id,
        [
            read_time(order_purchase_timestamp),
            read_time(order_approved_at),
            read_time(order_delivered_carrier_date),
            read_time(order_delivered_customer_date)
        ] AS times
    FROM raw_orders
    WHERE order_id IS NOT NULL
), steps (place, name) AS (
    VALUES (1, 'purchase'), (2, 'approval'), (3, 'carrier'), (4, 'delivery')
)
SELECT
    order_id,
    earlier.name AS earlier_step,
    later.name AS later_step,
    max(date_diff('second', times[later.place], times[earlier.place])) AS seconds_backwards
FROM steps AS earlier
JOIN steps AS later ON earlier.place < later.place
JOIN timelines ON times[later.place] < times[earlier.place]
GROUP BY ALL
