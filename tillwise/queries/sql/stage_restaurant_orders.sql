SELECT try_cast(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_id,
       try_cast(regexp_extract(f[2], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS store_id,
       try_strptime(replace(trim(f[3]), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
       try_cast(regexp_extract(f[4], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS loyalty_id,
       f[5] AS menu_items,
       try_cast(regexp_extract(f[6], '^ *([+-]?[\d.]+) *$', 1) AS DOUBLE) AS basket_value
FROM {_export_fields}
WHERE export = 'restaurant'
