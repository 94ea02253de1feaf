WITH pairs AS (
    SELECT e.visit_id, p.product_id, p.page_name AS product_name, p.product_category,
           count(*) FILTER (WHERE e.event_type = 1) AS v,
           count(*) FILTER (WHERE e.event_type = 2) AS a
    FROM web_events e JOIN page_hierarchy p ON e.page_id = p.page_id
    WHERE p.product_id IS NOT NULL
    GROUP BY e.visit_id, p.product_id, p.page_name, p.product_category
),
pv AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3),
f AS (
    SELECT product_name, product_category, sum(v) AS views, sum(a) AS cart_adds,
           count(*) FILTER (WHERE a > 0) AS cart_visits,
           count(*) FILTER (WHERE a > 0 AND pv.visit_id IS NOT NULL) AS purchases
    FROM pairs LEFT JOIN pv ON pairs.visit_id = pv.visit_id
    GROUP BY product_id, product_name, product_category
)
SELECT product_name, product_category, views::BIGINT AS views, cart_adds::BIGINT AS cart_adds,
       cart_visits::BIGINT AS cart_visits, purchases::BIGINT AS purchases,
       CASE WHEN views <> 0
            THEN ((2 * 100 * cart_adds::HUGEINT * 100 + views) // (2 * views))::DOUBLE / 100 END
           AS view_to_cart_pct,
       CASE WHEN cart_visits <> 0
            THEN ((2 * 100 * purchases::HUGEINT * 100 + cart_visits) // (2 * cart_visits))::DOUBLE / 100 END
           AS cart_to_purchase_pct
FROM f
