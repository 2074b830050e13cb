-- The order rows whose status is delivered.
SELECT * FROM fact_orders WHERE order_status = 'delivered'
