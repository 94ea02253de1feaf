WITH stays AS (
    SELECT DISTINCT region_id, node_id, customer_id, start_date, end_date
    FROM customer_nodes
    WHERE end_date > start_date
),
days AS (
    SELECT region_id, node_id, start_date AS day FROM stays
    UNION
    SELECT region_id, node_id, end_date FROM stays
),
counted AS (
    SELECT d.region_id, d.node_id, d.day, count(DISTINCT s.customer_id) AS customers
    FROM days d
    LEFT JOIN stays s
        ON s.region_id = d.region_id AND s.node_id = d.node_id
        AND s.start_date <= d.day AND d.day < s.end_date
    GROUP BY ALL
),
changes AS (
    SELECT * FROM counted
    QUALIFY customers IS DISTINCT FROM lag(customers) OVER (PARTITION BY region_id, node_id ORDER BY day)
),
runs AS (
    SELECT
        region_id,
        node_id,
        day AS start_date,
        lead(day) OVER (PARTITION BY region_id, node_id ORDER BY day) AS end_date,
        customers,
        customers = max(customers) OVER (PARTITION BY region_id, node_id) AS is_peak
    FROM changes
)
SELECT * FROM runs WHERE customers > 0
