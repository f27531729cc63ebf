SELECT export, file_name, line_no, line_text,
       [nullif(IF(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
        FOR x IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS f
FROM (
    SELECT 'receipts' AS export, * FROM receipts_csv
    UNION ALL SELECT 'products', * FROM products_csv
    UNION ALL SELECT 'loyalty', * FROM loyalty_csv
    UNION ALL SELECT 'restaurant', * FROM restaurant_csv
    UNION ALL SELECT 'campaigns', * FROM campaigns_csv
)
WHERE line_no <> 1 AND trim(line_text) <> ''
