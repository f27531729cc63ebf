SELECT receipt_id, min(ts) AS anchor_ts
FROM {_anchors}
WHERE receipt_id IS NOT NULL AND ts IS NOT NULL
GROUP BY receipt_id
