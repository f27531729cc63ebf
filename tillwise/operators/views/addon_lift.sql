-- Lift of each add-on product for each anchor family, against its share of add-on units.
--
-- One pass gives both counts: a receipt's least add-on, or the null that stands for none, also
-- counts the receipt itself. The sets and the window's partitions cannot outgrow the catalog.
WITH receipts AS (
    SELECT collect_set(family) FILTER (WHERE is_anchor) AS families,
           sort_array(collect_set(product_id) FILTER (WHERE is_addon)) AS addons
    FROM {lines}
    WHERE receipt_id IS NOT NULL
    GROUP BY receipt_id
),
together AS (
    SELECT anchor_family,
           product_id,
           count(*) AS addon_receipts,
           sum(count_if(coalesce(place, 0) = 0)) OVER (PARTITION BY anchor_family)
               AS anchor_receipts
    FROM receipts
    LATERAL VIEW explode(families) AS anchor_family
    LATERAL VIEW OUTER posexplode(addons) AS place, product_id
    GROUP BY anchor_family, product_id
)
SELECT anchor_family, product_id, addon_family, addon_receipts, anchor_receipts,
       addon_receipts / anchor_receipts AS p_addon_given_anchor,
       p_addon,
       -- The second factor is the same throughout a family, so equal fractions tie exactly.
       IF(p_addon > 0, (addon_receipts / total_qty) * (total_qty_all / anchor_receipts), NULL)
           AS lift
FROM together
JOIN {baseline} USING (product_id)
