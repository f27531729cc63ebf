SELECT DISTINCT receipt_id, family AS anchor_family FROM {_anchors} WHERE receipt_id IS NOT NULL
