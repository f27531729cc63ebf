WITH receipts AS (
    SELECT count(DISTINCT store_id) AS stores, count(DISTINCT loyalty_id) AS cards,
           count(DISTINCT ts::DATE) AS dates
    FROM receipt_lines
    WHERE receipt_id IS NOT NULL
    GROUP BY receipt_id
)
SELECT 'unknown_product' AS check_name, count(product_id) AS checked,
       (SELECT count(product_id) FROM receipt_lines ANTI JOIN products USING (product_id))
           AS failures
FROM receipt_lines
UNION ALL
SELECT 'unknown_shopper', count(loyalty_id),
       (SELECT count(loyalty_id) FROM receipt_lines ANTI JOIN loyalty_members USING (loyalty_id))
FROM receipt_lines
UNION ALL
SELECT 'unknown_diner', count(loyalty_id),
       (SELECT count(loyalty_id)
        FROM restaurant_orders ANTI JOIN loyalty_members USING (loyalty_id))
FROM restaurant_orders
UNION ALL SELECT 'receipt_many_stores', count(*), count(*) FILTER (stores > 1) FROM receipts
UNION ALL SELECT 'receipt_many_customers', count(*), count(*) FILTER (cards > 1) FROM receipts
UNION ALL SELECT 'receipt_many_dates', count(*), count(*) FILTER (dates > 1) FROM receipts
UNION ALL
SELECT 'repeated_order', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) AS copies FROM restaurant_orders GROUP BY order_id)
