WITH cells AS (
    SELECT 'receipt_lines' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {stage_receipt_lines})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {stage_products})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loyalty_members' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {stage_loyalty_members})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'restaurant_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {stage_restaurant_orders})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'campaigns' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {stage_campaigns})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
