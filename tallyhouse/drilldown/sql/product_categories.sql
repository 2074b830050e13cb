-- Each product's category in both languages.
SELECT product_id, category_name_pt, category_name_en FROM dim_products
