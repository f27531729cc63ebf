SELECT date, count(DISTINCT [loyalty_id]) AS anchor_customers,
       count(DISTINCT loyalty_id) FILTER (o.ts IS NOT NULL) AS restaurant_customers,
       coalesce(sum(cents), 0) / 100 AS restaurant_value,
       restaurant_customers / anchor_customers AS restaurant_conversion
FROM (SELECT DISTINCT date, loyalty_id FROM {_anchors})
LEFT JOIN {_orders} o USING (date, loyalty_id)
GROUP BY date
