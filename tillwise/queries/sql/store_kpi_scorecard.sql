WITH receipts AS (
    SELECT receipt_id, min(store_id) AS store_id, min(loyalty_id) AS loyalty_id, min(date) AS date,
           bool_or(is_anchor) AS anchored, count(*) FILTER (is_impulse) > 0 AS impulse,
           sum(coalesce(is_addon::INT * cents, 0)) AS addons,
           sum(coalesce((is_anchor OR is_addon)::INT * cents, 0)) AS goods
    FROM {_lines}
    WHERE receipt_id IS NOT NULL
    GROUP BY receipt_id
)
SELECT store_id, date_trunc('week', date)::DATE AS week, count(*) AS receipts,
       count(*) FILTER (anchored) AS anchor_receipts,
       avg(attached::INT) FILTER (anchored) AS attach_rate,
       avg(impulse::INT) FILTER (anchored) AS impulse_rate,
       avg(ate::INT) FILTER (anchored) AS restaurant_rate,
       sum(addons) / nullif(sum(goods), 0) AS addon_revenue_share
FROM (
    SELECT *, receipt_id IN (SELECT receipt_id FROM {addons_in_window}) AS attached,
           EXISTS (FROM {_orders} o WHERE o.loyalty_id = r.loyalty_id AND o.date = r.date) AS ate
    FROM receipts r
)
WHERE store_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
