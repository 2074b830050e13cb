-- Each line's total and relative freight.
SELECT order_id, order_item_id, total_value, 100 * freight_value / price AS freight_pct
FROM fact_order_items
