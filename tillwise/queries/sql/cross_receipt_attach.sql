SELECT a.receipt_id, a.loyalty_id, anchor_ts,
       count(*) FILTER (l.receipt_id = a.receipt_id) AS own_addon_lines,
       count(*) FILTER (l.receipt_id <> a.receipt_id) AS other_addon_lines,
       (count(l.receipt_id) > 0)::INT AS attached
FROM (
    SELECT receipt_id, loyalty_id, min(ts) AS anchor_ts, min(date) AS date, min(sec) AS opens
    FROM {_anchors}
    WHERE receipt_id IS NOT NULL AND loyalty_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
) a
LEFT JOIN {_addons} l
    ON l.loyalty_id = a.loyalty_id AND l.date = a.date AND l.sec - opens BETWEEN 0 AND 7200
GROUP BY ALL
