WITH distinct_events AS (
    SELECT DISTINCT visit_id, sequence_number, cookie_id, page_id, event_type, event_time
    FROM web_events
)
SELECT
    c.visit_id AS click_visit_id,
    c.sequence_number AS click_sequence_number,
    p.visit_id AS purchase_visit_id,
    p.sequence_number AS purchase_sequence_number,
    c.cookie_id,
    c.page_id,
    c.event_time AS click_time,
    p.event_time AS purchase_time
FROM distinct_events c
LEFT JOIN distinct_events p
    ON p.event_type = 3
    AND p.cookie_id = c.cookie_id
    AND p.event_time >= c.event_time
    AND p.event_time <= c.event_time + INTERVAL 168 HOUR
WHERE c.event_type = 5 AND c.cookie_id IS NOT NULL
