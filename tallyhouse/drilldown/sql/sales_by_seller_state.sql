-- Lines by the state of their seller.
SELECT seller_state, count(*) AS line_count, round(exact_sum(total_value), 2)::DOUBLE AS value
FROM fact_order_items
JOIN current_sellers USING (seller_id)
GROUP BY ALL
