-- Distinct orders and products by seller.
SELECT
    seller_id,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count
FROM fact_order_items
GROUP BY ALL
