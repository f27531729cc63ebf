SELECT family AS anchor_family, date, count(DISTINCT receipt_id) AS anchor_receipts,
       count(DISTINCT receipt_id) FILTER (attached = 1 AND family IS NOT NULL AND date IS NOT NULL)
           AS attached_receipts,
       attached_receipts / anchor_receipts AS attach_rate
FROM {_anchors}
JOIN (SELECT DISTINCT receipt_id, attached FROM {silver_transform}) USING (receipt_id)
GROUP BY family, date
