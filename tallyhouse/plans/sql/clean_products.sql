-- Typed product rows, one for each translation of their category, with their load time.
SELECT
    product_id,
    product_category_name AS category_name_pt,
    coalesce(product_category_name_english, product_category_name) AS category_name_en,
    read_number(product_weight_g) AS weight_g,
    read_number(product_length_cm) AS length_cm,
    read_number(product_height_cm) AS height_cm,
    read_number(product_width_cm) AS width_cm,
    round(
        length_cm::DECIMAL(20, 4) * height_cm::DECIMAL(20, 4) * width_cm::DECIMAL(20, 4), 2
    )::DOUBLE AS volume_cm3,
    raw_products._load_ts AS load_ts
FROM raw_products
LEFT JOIN raw_category_translation USING (product_category_name)
