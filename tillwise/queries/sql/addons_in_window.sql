SELECT receipt_id, product_id, family, qty, ts, anchor_ts, (sec - opens) / 60 AS after_anchor_min
FROM {_addons}
JOIN (SELECT receipt_id, min(ts) AS anchor_ts, min(sec) AS opens FROM {_anchors} GROUP BY ALL)
    USING (receipt_id)
WHERE sec - opens BETWEEN 0 AND 7200
