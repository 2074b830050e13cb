-- The values that are present but cannot be read as their silver type.
SELECT table_name, column_name, row_id, value AS raw_value, _load_ts AS load_ts
FROM bronze_cells
WHERE value IS NOT NULL AND CASE
    WHEN column_name IN (
        'order_purchase_timestamp', 'order_approved_at', 'order_delivered_customer_date',
        'order_estimated_delivery_date', 'review_creation_date'
    ) THEN read_time(value) IS NULL
    WHEN column_name IN (
        'order_item_id', 'payment_sequential', 'payment_installments', 'review_score'
    ) THEN read_whole(value) IS NULL
    WHEN column_name IN (
        'price', 'freight_value', 'payment_value',
        'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm'
    ) THEN read_number(value) IS NULL
END
