SELECT file_name, line_no, line_text,
       CASE WHEN receipt_id IS NULL THEN 'null_receipt_id'
            WHEN product_id IS NULL THEN 'null_product_id'
            WHEN ts IS NULL THEN 'null_ts'
            ELSE 'unknown_product' END AS reason
FROM {_till_records} r
WHERE receipt_id IS NULL OR ts IS NULL
   OR NOT EXISTS (FROM {stage_products} p WHERE p.product_id = r.product_id)
