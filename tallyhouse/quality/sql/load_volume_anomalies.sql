-- Days whose row count lies more than 4 standard deviations from that of the 28 days before.
WITH loads AS (
    SELECT table_name, load_ts::DATE AS load_date, sum(row_count)::BIGINT AS row_count
    FROM rows_per_load
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS day
    FROM loads
), daily AS (
    SELECT table_name, load_date, coalesce(row_count, 0) AS row_count
    FROM (SELECT DISTINCT table_name, day AS load_date FROM loads, calendar)
    LEFT JOIN loads USING (table_name, load_date)
)
SELECT
    *,
    avg(row_count) OVER earlier AS expected_rows,
    (row_count - expected_rows)
        / sqrt(greatest(var_samp(row_count) OVER earlier, expected_rows, 1)) AS z_score
FROM daily
WINDOW earlier AS (
    PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier = 28 AND abs(z_score) > 4
