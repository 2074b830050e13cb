-- The seller report's revenue as its joins are added one by one.
WITH once AS (
    SELECT seller_id, exact_sum(total_value) AS once
    FROM fact_order_items
    SEMI JOIN fact_orders USING (order_id)
    GROUP BY ALL
), resent AS (
    SELECT seller_id, exact_sum(total_value) AS resent
    FROM fact_order_items
    JOIN fact_orders USING (order_id)
    GROUP BY ALL
), reviewed AS (
    SELECT seller_id, exact_sum(total_value) AS reviewed
    FROM reviewed_lines
    GROUP BY ALL
), reported AS (
    SELECT seller_id, exact_sum(total_value) AS reported
    FROM reviewed_lines
    JOIN raw_sellers USING (seller_id)
    GROUP BY ALL
)
SELECT
    seller_id,
    round(reported, 2)::DOUBLE AS reported_revenue,
    round(once, 2)::DOUBLE AS counted_once,
    round(resent - once, 2)::DOUBLE AS from_resent_orders,
    round(reviewed - resent, 2)::DOUBLE AS from_extra_reviews,
    round(reported - reviewed, 2)::DOUBLE AS from_repeated_sellers
FROM once
JOIN resent USING (seller_id)
JOIN reviewed USING (seller_id)
JOIN reported USING (seller_id)
