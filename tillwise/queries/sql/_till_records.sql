SELECT file_name, line_no, line_text,
       try_cast(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS receipt_id,
       try_cast(regexp_extract(f[2], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS store_id,
       try_strptime(replace(trim(f[3]), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
       try_cast(regexp_extract(f[4], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS loyalty_id,
       try_cast(regexp_extract(f[5], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
       try_cast(regexp_extract(f[6], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS qty
FROM {_export_fields}
WHERE export = 'receipts'
