-- Goods and freight by seller.
SELECT
    seller_id,
    round(exact_sum(price), 2)::DOUBLE AS goods,
    round(exact_sum(freight_value), 2)::DOUBLE AS freight
FROM fact_order_items
GROUP BY ALL
