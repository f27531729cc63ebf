SELECT receipt_id, r.anchor_ts, count(w.ts) AS window_addon_lines,
       (count(w.ts) > 0)::INT AS attached
FROM {receipt_rollup} r LEFT JOIN {addons_in_window} w USING (receipt_id)
WHERE r.anchor_ts IS NOT NULL
GROUP BY ALL
