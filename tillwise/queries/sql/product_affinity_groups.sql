WITH RECURSIVE items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM {_basket_items}
),
edges AS (
    SELECT a.product_id, b.product_id AS other
    FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
    HAVING count(*) >= 3 AND 10 * count(*) >= greatest(a.baskets, b.baskets)
       AND 10000 * count(*) >= (SELECT count(DISTINCT receipt_id) FROM items)
),
reachable AS (
    FROM edges
    UNION
    SELECT r.product_id, e.other FROM reachable r JOIN edges e ON r.other = e.product_id
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size, links
FROM reachable
JOIN (SELECT product_id, count(*) AS links FROM edges GROUP BY ALL) USING (product_id)
GROUP BY ALL
