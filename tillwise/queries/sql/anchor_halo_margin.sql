WITH margins AS (
    SELECT *, coalesce(round(margin * 100)::BIGINT * qty, 0) AS earned
    FROM {_lines}
    WHERE receipt_id IS NOT NULL
),
receipts AS (
    SELECT receipt_id, coalesce(sum(earned) FILTER (is_addon), 0) AS addons,
           list_sort(list(DISTINCT product_id) FILTER (is_anchor)) AS anchors
    FROM margins
    GROUP BY receipt_id
),
shares AS (
    SELECT product_id, sum(earned) AS own,
           any_value(ceil((addons + 1 - list_position(anchors, product_id)) / len(anchors))) AS halo
    FROM margins JOIN receipts USING (receipt_id)
    WHERE is_anchor
    GROUP BY receipt_id, product_id
)
SELECT product_id, count(*) AS receipts, sum(own) / 100 AS own_margin,
       sum(halo) / 100 AS addon_margin, sum(own + halo) / 100 AS total_margin,
       round(sum(halo) / count(*)) / 100 AS addon_margin_per_receipt
FROM shares
GROUP BY product_id
