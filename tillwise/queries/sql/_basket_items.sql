SELECT DISTINCT receipt_id, product_id
FROM receipt_lines
WHERE receipt_id IS NOT NULL AND product_id IS NOT NULL
