SELECT count(DISTINCT receipt_id) AS total_receipts, count(*) AS total_lines,
       (SELECT count(DISTINCT order_id) FROM restaurant_orders) AS total_restaurant_orders,
       (SELECT count(*) FROM restaurant_orders) AS restaurant_rows
FROM receipt_lines
