SELECT anchor / 100 AS anchor_revenue, addon / 100 AS addon_revenue,
       meals / 100 AS restaurant_revenue, (anchor + addon + meals) / 100 AS total_revenue,
       round(1000 * addon / nullif(anchor + addon, 0)) / 1000 AS pct_from_addons,
       round((anchor + addon + meals) / nullif(receipts, 0)) / 100 AS avg_basket_value
FROM (
    SELECT sum(coalesce(is_anchor::INT * cents, 0)) AS anchor,
           sum(coalesce(is_addon::INT * cents, 0)) AS addon,
           (SELECT sum(cents) FROM {_orders}) AS meals, count(DISTINCT receipt_id) AS receipts
    FROM {_lines}
)
