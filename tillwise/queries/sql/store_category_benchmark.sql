WITH receipts AS (
    SELECT min(store_id) AS store_id,
           list_sort(list_distinct(list(IF(is_anchor, family, NULL)))) AS anchors,
           list(IF(is_addon, family, NULL)) AS addons
    FROM {_lines}
    WHERE receipt_id IS NOT NULL
    GROUP BY receipt_id
    HAVING bool_or(is_anchor)
),
cases AS (
    SELECT store_id, category, list_contains(addons, category)::INT AS holds,
           avg(holds) OVER (PARTITION BY anchors, category) AS chance
    FROM receipts,
         unnest(['CHAIRS', 'LAMPS', 'TEXTILES', 'KITCHENWARE', 'DECOR', 'STORAGE']) AS c(category)
    WHERE store_id IS NOT NULL
)
SELECT store_id, category, count(*) AS anchor_receipts, sum(holds)::BIGINT AS holding_receipts,
       fsum(chance) AS expected_receipts,
       holding_receipts / nullif(expected_receipts, 0) AS selling_index
FROM cases
GROUP BY store_id, category
