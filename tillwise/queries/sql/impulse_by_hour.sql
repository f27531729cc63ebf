SELECT hour_of_day, family, count(DISTINCT receipt_id) AS impulse_receipts, anchor_count,
       round(1000 * impulse_receipts / anchor_count) / 10 AS attach_rate_pct
FROM (
    SELECT receipt_id, hour(ts)::INT AS hour_of_day,
           count(*) OVER (PARTITION BY hour(ts)) AS anchor_count
    FROM {_anchors}
    WHERE ts IS NOT NULL
    GROUP BY receipt_id, ts
) JOIN {_lines} USING (receipt_id)
WHERE is_impulse
GROUP BY hour_of_day, family, anchor_count
