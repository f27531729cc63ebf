-- Daily share of anchor customers who order in the restaurant that day, and what they spend.
-- Shopping and dining meet in one aggregation, where a busy card shrinks to one row per day.
WITH visits AS (
    SELECT date, loyalty_id, true AS shopping, NULL AS cents
    FROM {anchors}
    UNION ALL
    SELECT date, loyalty_id, false, try_cast(rint(basket_value * 100) AS BIGINT)
    FROM {restaurant_day}
    WHERE date IS NOT NULL AND loyalty_id IS NOT NULL
),
shoppers AS (
    SELECT date, bool_or(NOT shopping) AS ate, sum(cents) AS cents
    FROM visits
    GROUP BY date, loyalty_id
    HAVING bool_or(shopping)
)
SELECT date,
       count(*) AS anchor_customers,
       count_if(ate) AS restaurant_customers,
       coalesce(sum(cents), 0) / 100 AS restaurant_value,
       count_if(ate) / count(*) AS restaurant_conversion
FROM shoppers
GROUP BY date
