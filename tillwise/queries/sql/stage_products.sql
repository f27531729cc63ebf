SELECT try_cast(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS product_id,
       f[2] AS family,
       f[3] AS size_class,
       f[4] AS sku,
       try_cast(regexp_extract(f[5], '^ *([+-]?[\d.]+) *$', 1) AS DOUBLE) AS price,
       try_cast(regexp_extract(f[6], '^ *([+-]?[\d.]+) *$', 1) AS DOUBLE) AS margin
FROM {_export_fields}
WHERE export = 'products'
