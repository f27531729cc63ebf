WITH holders AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, is_anchor) AS receipts
    FROM (SELECT DISTINCT receipt_id, product_id, is_anchor, is_addon FROM {_lines})
    WHERE receipt_id IS NOT NULL AND (is_anchor OR is_addon)
)
SELECT a.product_id AS anchor_product_id, b.product_id AS addon_product_id,
       count(*) AS pair_receipts, a.receipts AS anchor_receipts, b.receipts AS addon_receipts,
       count(*) / a.receipts AS confidence, confidence / (b.receipts / n) AS lift
FROM holders a JOIN holders b USING (receipt_id),
     (SELECT count(DISTINCT receipt_id) AS n FROM receipt_lines)
WHERE a.is_anchor AND NOT b.is_anchor AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.receipts, b.receipts, n
HAVING count(*) >= 3
