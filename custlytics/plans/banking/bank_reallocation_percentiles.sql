WITH stays AS (
    SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date
    FROM customer_nodes
    WHERE end_date <> DATE '9999-12-31'
),
ranked AS (
    SELECT
        region_name,
        CAST(end_date - start_date AS INTEGER) AS days,
        row_number() OVER (PARTITION BY region_name ORDER BY end_date - start_date) AS rank,
        count(*) OVER (PARTITION BY region_name) AS stays
    FROM stays JOIN regions USING (region_id)
)
SELECT
    region_name,
    stays,
    min(days) FILTER (100 * rank >= 50 * stays) AS p50_days,
    min(days) FILTER (100 * rank >= 80 * stays) AS p80_days,
    min(days) FILTER (100 * rank >= 95 * stays) AS p95_days
FROM ranked
GROUP BY region_name, stays
