-- Daily attach rate in which a receipt counts once per family and date of its own anchor lines.
WITH anchors AS (
    SELECT DISTINCT receipt_id, family, date
    FROM {lines}
    WHERE is_anchor AND receipt_id IS NOT NULL
),
daily AS (
    SELECT family AS anchor_family,
           date,
           count(*) AS anchor_receipts,
           IF(family IS NULL OR date IS NULL, 0, count(hit.receipt_id)) AS attached_receipts
    FROM anchors
    LEFT JOIN {attached} AS hit USING (receipt_id)
    GROUP BY family, date
)
SELECT *, attached_receipts / anchor_receipts AS attach_rate FROM daily
