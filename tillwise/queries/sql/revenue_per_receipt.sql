SELECT date, revenue_per_receipt, revenue_per_anchor_customer, anchor_receipts, total_receipts
FROM (
    SELECT date, count(DISTINCT receipt_id) AS total_receipts,
           round(sum(cents) / total_receipts) / 100 AS revenue_per_receipt
    FROM {_lines}
    GROUP BY date
) JOIN (
    SELECT b.date, count(*) AS anchor_receipts,
           round(sum(cents) / count(*)) / 100 AS revenue_per_anchor_customer
    FROM {silver_transform} b JOIN {_lines} USING (receipt_id)
    GROUP BY b.date
) USING (date)
