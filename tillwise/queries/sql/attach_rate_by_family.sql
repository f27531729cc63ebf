SELECT anchor_family, sum(anchor_receipts)::BIGINT AS total_anchor_receipts,
       sum(attached_receipts)::BIGINT AS total_attached_receipts,
       round(1000 * total_attached_receipts / total_anchor_receipts) / 10 AS overall_attach_rate_pct
FROM {gold_attach_metrics}
GROUP BY anchor_family
