-- Customers and spend by segment.
SELECT segment, count(*) AS customer_count, exact_sum(monetary)::DOUBLE AS spend
FROM rpt_customer_segments
GROUP BY ALL
