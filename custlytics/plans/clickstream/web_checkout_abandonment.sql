WITH ch AS (
    SELECT DISTINCT e.visit_id
    FROM web_events e JOIN page_hierarchy p ON e.page_id = p.page_id
    WHERE e.event_type = 1 AND p.page_name = 'Checkout'
),
pu AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3),
a AS (
    SELECT count(*) AS checkout_visits,
           count(*) FILTER (WHERE visit_id NOT IN (SELECT visit_id FROM pu)) AS abandoned
    FROM ch
),
v AS (SELECT count(DISTINCT visit_id) AS visits FROM web_events)
SELECT checkout_visits::BIGINT AS checkout_visits, abandoned::BIGINT AS abandoned,
       CASE WHEN checkout_visits <> 0 THEN (sign((100 * abandoned)) * sign(checkout_visits) * ((2 * abs((100 * abandoned)::HUGEINT) * 100 + abs(checkout_visits)) // (2 * abs(checkout_visits))))::DOUBLE / 100 END AS pct_of_checkout,
       CASE WHEN visits <> 0 THEN (sign((100 * abandoned)) * sign(visits) * ((2 * abs((100 * abandoned)::HUGEINT) * 100 + abs(visits)) // (2 * abs(visits))))::DOUBLE / 100 END AS pct_of_all
FROM a, v
