SELECT date, anchor_family, attach_rate,
       round(1000 * attached_receipts / anchor_receipts) / 10 AS attach_rate_pct
FROM {gold_attach_metrics}
WHERE date >= DATE '2026-02-10' - 30
