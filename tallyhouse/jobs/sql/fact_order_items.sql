-- One typed row per order line with a positive price.
SELECT *, price + freight_value AS total_value
FROM (
    SELECT
        order_id,
        read_whole(order_item_id) AS order_item_id,
        product_id,
        seller_id,
        read_number(price) AS price,
        read_number(freight_value) AS freight_value
    FROM raw_order_items
)
WHERE price > 0
