SELECT DISTINCT receipt_id, store_id, date, loyalty_id,
       coalesce(receipt_id IN (SELECT receipt_id FROM {addons_in_window}), false)::INT AS attached
FROM {_anchors}
