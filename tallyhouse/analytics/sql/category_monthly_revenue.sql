-- Each category's month against all categories and against its own month before.
WITH monthly AS (
    SELECT order_month, category, count(DISTINCT order_id) AS total_orders, sum(price) AS revenue
    FROM delivered_lines
    WHERE order_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    this.revenue / sum(this.revenue) OVER (PARTITION BY this.order_month) AS month_share,
    this.revenue / earlier.revenue AS growth
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.category IS NOT DISTINCT FROM this.category
    AND earlier.order_month + INTERVAL 1 MONTH = this.order_month
