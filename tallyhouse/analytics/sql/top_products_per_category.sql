-- The first ten products of each category in the product report.
SELECT
    category_name_en,
    row_number() OVER (category ORDER BY total_revenue DESC, product_id) AS product_rank,
    product_id,
    total_revenue,
    total_orders,
    avg_review_score,
    total_revenue / nullif(sum(total_revenue) OVER category, 0) AS category_share
FROM rpt_product_performance
WINDOW category AS (PARTITION BY category_name_en)
QUALIFY product_rank <= 10
