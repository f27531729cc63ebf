-- The part of enrich_lines that the other views read.
SELECT receipt_id, ts, loyalty_id, product_id, qty, family,
       CAST(ts AS DATE) AS date,
       size_class = '{anchor_class}' AS is_anchor,
       size_class = '{addon_class}' AS is_addon,
       CAST(ts - {clock_origin} AS BIGINT) AS second
FROM {receipt_lines} JOIN {products} USING (product_id)
