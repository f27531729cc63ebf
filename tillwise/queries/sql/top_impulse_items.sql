SELECT family, product_id, sku, price, sum(qty)::BIGINT AS total_qty_sold,
       count(DISTINCT receipt_id) AS times_purchased
FROM {_lines}
WHERE is_impulse
GROUP BY ALL
ORDER BY total_qty_sold DESC NULLS LAST, product_id, family, sku NULLS LAST, price NULLS LAST
LIMIT 20
