WITH e AS (
    SELECT DISTINCT visit_id, sequence_number, page_id FROM web_events
    WHERE page_id IN (SELECT page_id FROM page_hierarchy)
),
p AS (SELECT *, lag(page_id) OVER (PARTITION BY visit_id ORDER BY sequence_number) AS before FROM e),
q AS (SELECT visit_id, sequence_number, page_id FROM p WHERE before IS DISTINCT FROM page_id),
s AS (
    SELECT lag(page_id) OVER (PARTITION BY visit_id ORDER BY sequence_number) AS a, page_id AS b FROM q
    UNION ALL
    SELECT arg_max(page_id, sequence_number), NULL FROM q GROUP BY visit_id
),
c AS (SELECT a, b, count(*) AS steps FROM s GROUP BY a, b),
t AS (SELECT *, sum(steps) OVER (PARTITION BY a) AS total FROM c)
SELECT t.a AS from_page_id, t.b AS to_page_id, x.page_name AS from_page, y.page_name AS to_page,
       t.steps::BIGINT AS steps, ((20000 * t.steps + t.total) // (2 * t.total))::DOUBLE / 100 AS pct
FROM t LEFT JOIN page_hierarchy x ON x.page_id = t.a LEFT JOIN page_hierarchy y ON y.page_id = t.b
