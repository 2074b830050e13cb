-- Each order with the totals of its lines, payments and reviews.
SELECT order_id, customer_id, order_status, purchase_ts, is_late, items.*, payments.*, reviews.*
FROM orders_upsert AS sale, LATERAL (
    SELECT
        count(*) AS item_count,
        count(DISTINCT seller_id) AS seller_count,
        sum(total_value) AS items_value
    FROM fact_order_items WHERE order_id = sale.order_id
) AS items, LATERAL (
    SELECT count(*) AS payment_count, sum(payment_value) AS paid_value
    FROM fact_payments WHERE order_id = sale.order_id
) AS payments, LATERAL (
    SELECT count(*) AS review_count, avg(review_score) AS avg_review_score
    FROM fact_reviews WHERE order_id = sale.order_id
) AS reviews
