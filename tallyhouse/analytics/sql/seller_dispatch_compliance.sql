-- Each seller's parcels by the hours from their shipping limit to their handover.
WITH parcels AS (
    SELECT
        seller_id,
        order_id,
        date_diff(
            'second',
            max(read_time(shipping_limit_date)),
            min(read_time(order_delivered_carrier_date))
        ) / 3600 AS hours
    FROM raw_order_items
    LEFT JOIN raw_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    seller_id,
    count(*) AS parcel_count,
    count(hours) AS timed_parcels,
    count(*) FILTER (hours > 0) AS late_parcels,
    avg(hours) FILTER (hours > 0) AS avg_hours_late
FROM parcels
GROUP BY ALL
