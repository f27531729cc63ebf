SELECT count(DISTINCT (loyalty_id, date)) AS anchor_customer_days,
       count(DISTINCT (loyalty_id, date)) FILTER (o.ts IS NOT NULL) AS restaurant_customer_days,
       round(1000 * restaurant_customer_days / nullif(anchor_customer_days, 0)) / 10
           AS conversion_rate_pct
FROM {_anchors} LEFT JOIN {_orders} o USING (loyalty_id, date)
WHERE loyalty_id IS NOT NULL AND date IS NOT NULL
