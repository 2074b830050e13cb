-- Each customer's latest purchase among their orders that have lines.
SELECT customer_id, max(purchase_ts) AS last_purchase_ts
FROM fact_orders
SEMI JOIN fact_order_items USING (order_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
