WITH pairs AS (
    SELECT e.visit_id, p.product_id, p.page_name AS product_name, p.product_category,
           count(*) FILTER (WHERE e.event_type = 1) AS v,
           count(*) FILTER (WHERE e.event_type = 2) AS a
    FROM web_events e JOIN page_hierarchy p ON e.page_id = p.page_id
    WHERE p.product_id IS NOT NULL
    GROUP BY e.visit_id, p.product_id, p.page_name, p.product_category
),
pv AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3)
SELECT product_category, sum(v)::BIGINT AS views, sum(a)::BIGINT AS cart_adds,
       (count(*) FILTER (WHERE a = 1 AND pv.visit_id IS NULL))::BIGINT AS abandoned,
       (count(*) FILTER (WHERE a = 1 AND pv.visit_id IS NOT NULL))::BIGINT AS purchases
FROM pairs LEFT JOIN pv ON pairs.visit_id = pv.visit_id
GROUP BY product_category
