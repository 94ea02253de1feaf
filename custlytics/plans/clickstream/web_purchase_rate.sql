WITH p AS (
    SELECT count(DISTINCT e.visit_id) AS p
    FROM web_events e JOIN event_identifier i ON e.event_type = i.event_type
    WHERE i.event_name = 'Purchase'
),
v AS (SELECT count(DISTINCT visit_id) AS v FROM web_events)
SELECT CASE WHEN v > 0 THEN (100 * p // v)::BIGINT END AS purchase_pct
FROM p, v
