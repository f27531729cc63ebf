SELECT receipt_id, store_id, ts, loyalty_id, product_id, qty, family, size_class, sku, price,
       margin, date, is_anchor, is_addon
FROM {_lines}
