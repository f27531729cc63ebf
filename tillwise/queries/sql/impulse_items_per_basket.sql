SELECT date, count(DISTINCT receipt_id) AS anchor_receipts,
       count(*) FILTER (is_impulse) AS total_impulse_items,
       round(100 * total_impulse_items / nullif(anchor_receipts, 0)) / 100 AS avg_impulse_per_basket
FROM (SELECT DISTINCT receipt_id, date FROM {_anchors})
LEFT JOIN {_lines} USING (receipt_id, date)
GROUP BY date
