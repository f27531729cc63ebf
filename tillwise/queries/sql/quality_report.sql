WITH nulls AS (
    SELECT 'stg_transactions' AS table_name,
           unnest(['receipt_id', 'product_id', 'ts']) AS column_name,
           unnest([receipt_id IS NULL, product_id IS NULL, ts IS NULL]) AS failed
    FROM receipt_lines
    UNION ALL
    SELECT 'stg_products', unnest(['product_id', 'family', 'size_class']),
           unnest([product_id IS NULL, family IS NULL, size_class IS NULL])
    FROM products
    UNION ALL
    SELECT 'fct_attach_rate', unnest(['date', 'anchor_family']),
           unnest([date IS NULL, anchor_family IS NULL])
    FROM {attach_rate_mart}
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT table_name, column_name, 'not_null' AS check_name, count(*) FILTER (failed) AS failures
    FROM nulls
    GROUP BY ALL
    UNION ALL
    SELECT 'stg_products', 'product_id', 'unique', count(product_id)
    FROM (SELECT product_id FROM products GROUP BY ALL HAVING count(*) > 1)
)
