-- Each product as it was last sent.
SELECT DISTINCT ON (product_id) * EXCLUDE (load_ts)
FROM clean_products
ORDER BY load_ts DESC, category_name_pt, category_name_en, weight_g, length_cm, height_cm, width_cm
