-- The categories for which no English name was ever sent.
SELECT category_name_pt AS category, count(*) AS row_count
FROM dim_products
ANTI JOIN raw_category_translation
    ON product_category_name = category_name_pt AND product_category_name_english IS NOT NULL
WHERE category_name_pt IS NOT NULL
GROUP BY ALL
