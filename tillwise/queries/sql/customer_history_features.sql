WITH events AS (
    SELECT loyalty_id, date, loaded_at, true AS scan, is_anchor, cents FROM {_lines}
    UNION ALL SELECT loyalty_id, date, loaded_at, false, false, NULL FROM {_orders}
),
visits AS (
    SELECT loyalty_id, date, bool_or(NOT scan) AS meal
    FROM events
    WHERE loyalty_id IS NOT NULL AND date IS NOT NULL
    GROUP BY loyalty_id, date
    HAVING bool_or(is_anchor)
),
known_days AS (
    SELECT v.*, v.date - e.date AS ago, bool_or(scan) AS shopped, bool_or(is_anchor) AS anchored,
           bool_or(NOT scan) AS ate, sum(cents) AS cents
    FROM visits v
    LEFT JOIN events e ON e.loyalty_id = v.loyalty_id AND e.date < v.date AND loaded_at < v.date
    GROUP BY ALL
)
SELECT loyalty_id, date,
       count(*) FILTER (shopped) AS earlier_shopping_days,
       count(*) FILTER (anchored) AS earlier_anchor_days,
       count(*) FILTER (ate) AS earlier_restaurant_days,
       avg(ate::INT) FILTER (anchored) AS earlier_conversion,
       (min(ago) FILTER (shopped))::INT AS days_since_shopping,
       (min(ago) FILTER (ate))::INT AS days_since_restaurant,
       coalesce(sum(cents) FILTER (ago <= 28), 0) / 100 AS recent_revenue,
       meal::INT AS visited_restaurant
FROM known_days
GROUP BY loyalty_id, date, meal
