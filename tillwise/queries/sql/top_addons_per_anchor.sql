SELECT anchor_family, addon_family, product_id,
       round(l.lift::DECIMAL(30, 12), 2)::DOUBLE AS lift,
       round(1000 * addon_receipts / anchor_receipts) / 10 AS attach_rate_pct
FROM {gold_addon_lift} l
QUALIFY row_number() OVER (
    PARTITION BY anchor_family ORDER BY l.lift DESC NULLS LAST, product_id, addon_family NULLS LAST
) <= 10
