SELECT category, receipts, holding_receipts, rate
FROM {category_prevalence}
WHERE anchor_family = 'SOFAS'
