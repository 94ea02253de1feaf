WITH distinct_events AS (
    SELECT DISTINCT visit_id, sequence_number, cookie_id, event_type, event_time
    FROM web_events
    WHERE cookie_id IS NOT NULL
),
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY cookie_id ORDER BY event_time) AS gap
    FROM distinct_events
),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap >= INTERVAL 30 MINUTE)
        OVER (PARTITION BY cookie_id ORDER BY event_time) AS session
    FROM gaps
)
SELECT
    cookie_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS events,
    count(DISTINCT visit_id) AS visits,
    count(*) FILTER (event_type = 1) AS page_views,
    count(*) FILTER (event_type = 2) AS cart_adds,
    count(*) FILTER (event_type = 3) > 0 AS purchase
FROM numbered
GROUP BY cookie_id, session
