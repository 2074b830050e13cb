-- Frequent sets grown one category at a time, each with the orders that hold it.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category_name_en AS category
    FROM fact_order_items
    JOIN dim_products USING (product_id)
    WHERE order_id IS NOT NULL AND category_name_en IS NOT NULL
), held (order_id, names) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM members
    UNION ALL
    SELECT order_id, list_append(names, category)
    FROM held
    JOIN members USING (order_id)
    WHERE len(names) = 0 OR category > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, category)
        >= (SELECT greatest(3, count(DISTINCT order_id) / 1000) FROM members)
)
SELECT array_to_string(names, '|') AS categories, len(names) AS set_size, count(*) AS order_count
FROM held
WHERE len(names) > 0
GROUP BY names
