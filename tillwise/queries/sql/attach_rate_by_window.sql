WITH cases AS (
    SELECT *, unnest([0, 5, 15, 30, 60, 120, 240]) AS window_minutes
    FROM {receipt_anchor_families}
),
delays AS (
    SELECT receipt_id, sec - epoch(date_trunc('second', anchor_ts)) AS delay
    FROM {_lines} JOIN {first_anchor_time} USING (receipt_id)
    WHERE is_addon
)
SELECT anchor_family, window_minutes, count(*) FILTER (attached) AS attached_receipts,
       count(*) AS anchor_receipts, attached_receipts / anchor_receipts AS attach_rate
FROM (
    SELECT *, EXISTS (
        FROM delays d WHERE d.receipt_id = c.receipt_id AND delay BETWEEN 0 AND window_minutes * 60
    ) AS attached
    FROM cases c
)
GROUP BY anchor_family, window_minutes
