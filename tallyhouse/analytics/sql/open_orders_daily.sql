-- Each day checked against every order placed by then.
WITH expected AS (
    SELECT
        purchase_ts::DATE AS placed,
        delivered_ts::DATE AS arrived,
        estimated_delivery_ts::DATE AS due
    FROM orders_upsert
    WHERE purchase_ts IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), days AS (
    SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS report_date
    FROM expected
)
SELECT
    report_date,
    count(*) FILTER (placed = report_date) AS placed_orders,
    count(*) FILTER (coalesce(arrived > report_date, true)) AS open_orders,
    count(*) FILTER (coalesce(arrived > report_date, true) AND due <= report_date) AS overdue_orders
FROM days
JOIN expected ON placed <= report_date
GROUP BY ALL
