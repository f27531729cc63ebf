SELECT loyalty_id, date, count(ts) AS order_rows, coalesce(sum(cents), 0) / 100 AS restaurant_value,
       (count(ts) > 0)::INT AS converted
FROM (SELECT DISTINCT loyalty_id, date FROM {_anchors})
LEFT JOIN {_orders} USING (loyalty_id, date)
WHERE loyalty_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
