WITH v AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3),
b AS (
    SELECT DISTINCT e.visit_id, p.page_id, p.page_name
    FROM web_events e JOIN v ON e.visit_id = v.visit_id JOIN page_hierarchy p ON e.page_id = p.page_id
    WHERE e.event_type = 2 AND p.product_id IS NOT NULL
),
n AS (SELECT page_id, count(*) AS n FROM b GROUP BY page_id),
x AS (
    SELECT l.page_id AS page_id_a, r.page_id AS page_id_b, l.page_name AS product_a, r.page_name AS product_b,
           count(*) AS visits
    FROM b l JOIN b r ON l.visit_id = r.visit_id AND l.page_id < r.page_id
    GROUP BY ALL
)
SELECT page_id_a, page_id_b, product_a, product_b, visits::BIGINT AS visits,
       visits::DOUBLE * (SELECT count(*) FROM v) / (na.n::DOUBLE * nb.n) AS lift
FROM x JOIN n na ON na.page_id = page_id_a JOIN n nb ON nb.page_id = page_id_b
