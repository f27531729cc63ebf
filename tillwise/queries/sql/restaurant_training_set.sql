SELECT receipt_id, sum(cents) / 100 AS basket_value, sum(qty)::BIGINT AS item_count,
       count(*) FILTER (is_addon) AS addon_count, count(*) FILTER (family = 'DECOR') AS decor_count,
       count(*) FILTER (family = 'KITCHENWARE') AS kitchen_count,
       count(*) FILTER (family = 'LAMPS') AS lamp_count, count(DISTINCT family) AS family_diversity,
       household_size, home_distance_km, (isodow(a.ts) >= 6)::INT AS is_weekend,
       (hour(a.ts) >= 14)::INT AS is_afternoon, coalesce(ate, 0) AS visited_restaurant
FROM {_first_anchors} a
LEFT JOIN (SELECT DISTINCT loyalty_id, date, 1 AS ate FROM {_orders}) USING (loyalty_id, date)
JOIN {_lines} USING (receipt_id)
GROUP BY ALL
