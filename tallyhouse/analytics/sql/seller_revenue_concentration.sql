-- All sellers by falling revenue, with running shares.
SELECT
    seller_id,
    earned::DOUBLE AS revenue,
    row_number() OVER ranking AS seller_rank,
    earned / sum(earned) OVER () AS revenue_share,
    sum(earned) OVER ranking / sum(earned) OVER () AS cumulative_share
FROM (
    SELECT seller_id, exact_sum(price) AS earned
    FROM delivered_lines
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY earned DESC, seller_id)
