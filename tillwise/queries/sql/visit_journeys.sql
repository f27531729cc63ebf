WITH events AS (
    SELECT *, epoch(date_trunc('second', ts))::BIGINT AS sec
    FROM (
        SELECT loyalty_id, store_id, ts, false AS meal, size_class = 'LARGE' AS anchor,
               round(price * 100)::BIGINT * qty AS cents
        FROM receipt_lines LEFT JOIN products USING (product_id)
        UNION ALL
        SELECT loyalty_id, store_id, ts, true, false, cents FROM {_orders}
    )
    WHERE loyalty_id IS NOT NULL AND store_id IS NOT NULL AND ts IS NOT NULL
),
paused AS (
    SELECT *, sec - lag(sec) OVER (PARTITION BY loyalty_id, store_id ORDER BY sec) AS pause
    FROM events
),
visits AS (
    SELECT min(sec) FILTER (meal) AS ate, min(sec) FILTER (NOT meal) AS first_scan,
           max(sec) FILTER (NOT meal) AS last_scan, max(sec) - min(sec) AS seconds,
           count(*) FILTER (anchor) > 0 AS has_anchor,
           coalesce(sum(cents) FILTER (NOT meal), 0) AS shop,
           coalesce(sum(cents) FILTER (meal), 0) AS food
    FROM (
        SELECT *, count(*) FILTER (pause > 10800)
                      OVER (PARTITION BY loyalty_id, store_id ORDER BY sec) AS visit
        FROM paused
    )
    GROUP BY loyalty_id, store_id, visit
)
SELECT CASE WHEN ate IS NULL THEN 'Shop Only' WHEN first_scan IS NULL THEN 'Meal Only'
            WHEN ate < first_scan THEN 'Meal First' WHEN ate < last_scan THEN 'Meal Between'
            ELSE 'Meal After' END AS journey,
       has_anchor, count(*) AS visits, round(sum(seconds) / (6 * count(*))) / 10 AS avg_minutes,
       round(sum(shop) / count(*)) / 100 AS avg_shop_value,
       round(sum(food) / count(*)) / 100 AS avg_restaurant_value,
       round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct_of_visits
FROM visits
GROUP BY 1, 2
