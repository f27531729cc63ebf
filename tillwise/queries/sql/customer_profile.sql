WITH lines AS {_lines}, meals AS {_orders}
SELECT loyalty_id, count(DISTINCT receipt_id) AS receipts,
       count(DISTINCT receipt_id) FILTER (is_anchor) AS anchor_receipts,
       coalesce(sum(cents) FILTER (is_anchor), 0) / 100 AS anchor_revenue,
       coalesce(sum(cents) FILTER (is_addon), 0) / 100 AS addon_revenue,
       (SELECT count(DISTINCT o.date) FROM meals o WHERE o.loyalty_id = m.loyalty_id)
           AS restaurant_days,
       (SELECT coalesce(sum(o.cents), 0) / 100 FROM meals o WHERE o.loyalty_id = m.loyalty_id)
           AS restaurant_revenue,
       max(date) AS last_purchase_date,
       (SELECT l.family
        FROM lines l
        WHERE l.loyalty_id = m.loyalty_id AND l.is_addon AND l.family IS NOT NULL
        GROUP BY l.family
        ORDER BY count(*) DESC, l.family
        LIMIT 1) AS top_addon_family
FROM loyalty_members m LEFT JOIN lines USING (loyalty_id)
GROUP BY m.loyalty_id
