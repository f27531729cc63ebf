WITH families AS (
    SELECT *, count(*) OVER (PARTITION BY anchor_family) AS anchor_receipts
    FROM {receipt_anchor_families}
    WHERE anchor_family IS NOT NULL
)
SELECT anchor_family, b.product_id, addon_family, count(DISTINCT receipt_id) AS addon_receipts,
       anchor_receipts, addon_receipts / anchor_receipts AS p_addon_given_anchor, p_addon,
       IF(p_addon > 0, (addon_receipts * total_qty_all) / (anchor_receipts * total_qty), NULL)
           AS lift
FROM families
JOIN {_addons} a USING (receipt_id)
JOIN {gold_addon_baseline} b
    ON a.product_id = b.product_id AND a.family IS NOT DISTINCT FROM addon_family
GROUP BY anchor_family, b.product_id, addon_family, anchor_receipts, p_addon,
         total_qty, total_qty_all
