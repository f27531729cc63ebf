WITH RECURSIVE items AS {_basket_items},
cutoff AS (SELECT greatest(3, count(DISTINCT receipt_id) / 4000) AS baskets FROM items),
sets AS (
    SELECT [product_id] AS ids, list(receipt_id) AS receipts
    FROM items
    GROUP BY product_id
    HAVING count(*) >= (FROM cutoff)
    UNION ALL
    SELECT list_append(ids, product_id), list(receipt_id)
    FROM (SELECT ids, unnest(receipts) AS receipt_id FROM sets) JOIN items USING (receipt_id)
    WHERE product_id > ids[-1]
    GROUP BY ids, product_id
    HAVING count(*) >= (FROM cutoff)
)
SELECT ids, len(receipts) AS baskets,
       len(receipts) / (SELECT count(DISTINCT receipt_id) FROM items) AS support
FROM sets
