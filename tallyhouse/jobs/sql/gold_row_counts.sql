-- The size of each report.
UNPIVOT (
    SELECT
        (SELECT count(*) FROM rpt_daily_revenue) AS rpt_daily_revenue,
        (SELECT count(*) FROM rpt_product_performance) AS rpt_product_performance,
        (SELECT count(*) FROM rpt_customer_segments) AS rpt_customer_segments,
        (SELECT count(*) FROM rpt_payment_analysis) AS rpt_payment_analysis,
        (SELECT count(*) FROM rpt_seller_performance) AS rpt_seller_performance
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
