WITH holders AS (
    SELECT *, count(*) OVER (PARTITION BY later, product_id, is_anchor) AS receipts
    FROM (
        SELECT DISTINCT date >= '2026-01-27' AS later, receipt_id, product_id, is_anchor
        FROM {_lines}
        WHERE receipt_id IS NOT NULL AND (is_anchor OR is_addon)
    )
),
pairs AS (
    SELECT later, a.product_id AS anchor_product_id, b.product_id AS addon_product_id,
           a.receipts AS anchors, b.receipts AS addons, count(*) AS together
    FROM holders a JOIN holders b USING (later, receipt_id)
    WHERE a.is_anchor AND NOT b.is_anchor AND a.product_id <> b.product_id
    GROUP BY ALL
),
advice AS (
    SELECT anchor_product_id, addon_product_id,
           row_number() OVER (
               PARTITION BY anchor_product_id ORDER BY together DESC, addon_product_id
           )::INT AS position,
           together / anchors AS confidence
    FROM pairs, (SELECT count(DISTINCT receipt_id) AS n FROM receipt_lines WHERE ts < '2026-01-27')
    WHERE NOT later AND together >= 3 AND together * n > anchors * addons
    QUALIFY position <= 3
)
SELECT advice.*, coalesce(h.receipts, 0) AS later_receipts,
       coalesce(p.together, 0) AS later_pair_receipts,
       later_pair_receipts / h.receipts AS later_confidence
FROM advice
LEFT JOIN (FROM pairs WHERE later) p USING (anchor_product_id, addon_product_id)
LEFT JOIN (SELECT DISTINCT product_id, receipts FROM holders WHERE later AND is_anchor) h
    ON h.product_id = advice.anchor_product_id
