SELECT family AS impulse_category, count(DISTINCT receipt_id) AS receipts_with_impulse,
       total_anchor_receipts,
       round(1000 * receipts_with_impulse / total_anchor_receipts) / 10 AS attach_rate_pct
FROM (
    SELECT receipt_id, count(*) OVER () AS total_anchor_receipts FROM {_anchors} GROUP BY receipt_id
) JOIN {_lines} USING (receipt_id)
WHERE is_impulse
GROUP BY family, total_anchor_receipts
