SELECT anchor_family, date_trunc('week', date)::DATE AS week,
       avg(round(1000 * attached_receipts / anchor_receipts) / 10) AS avg_attach_rate_pct
FROM {gold_attach_metrics}
WHERE date IS NOT NULL
GROUP BY ALL
