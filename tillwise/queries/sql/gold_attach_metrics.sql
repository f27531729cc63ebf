SELECT anchor_family, date, count(*) AS anchor_receipts,
       count(*) FILTER (attached = 1 AND anchor_family IS NOT NULL AND date IS NOT NULL)
           AS attached_receipts,
       attached_receipts / anchor_receipts AS attach_rate
FROM (SELECT DISTINCT * EXCLUDE (store_id) FROM {silver_transform})
JOIN {receipt_anchor_families} USING (receipt_id)
GROUP BY anchor_family, date
