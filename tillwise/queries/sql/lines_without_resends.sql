FROM receipt_lines ANTI JOIN {resent_receipts} USING (receipt_id, loaded_at)
