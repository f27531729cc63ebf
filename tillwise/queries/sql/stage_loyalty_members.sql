SELECT try_cast(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS loyalty_id,
       try_cast(regexp_extract(f[2], '^ *([+-]?[\d.]+) *$', 1) AS DOUBLE) AS home_distance_km,
       try_cast(regexp_extract(f[3], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS household_size
FROM {_export_fields}
WHERE export = 'loyalty'
