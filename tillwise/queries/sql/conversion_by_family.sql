SELECT anchor_family,
       count(DISTINCT (loyalty_id, date)) FILTER (loyalty_id IS NOT NULL AND date IS NOT NULL)
           AS anchor_customers,
       count(DISTINCT (loyalty_id, date)) FILTER (o.ts IS NOT NULL) AS restaurant_customers,
       round(1000 * restaurant_customers / nullif(anchor_customers, 0)) / 10 AS conversion_rate_pct
FROM {_anchors}
JOIN {receipt_anchor_families} USING (receipt_id)
LEFT JOIN {_orders} o USING (loyalty_id, date)
GROUP BY anchor_family
