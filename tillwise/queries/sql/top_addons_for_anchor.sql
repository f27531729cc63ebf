SELECT addon_family, product_id, lift, p_addon_given_anchor, p_addon
FROM {gold_addon_lift}
WHERE anchor_family = 'SOFAS'
ORDER BY lift DESC NULLS LAST, product_id, addon_family NULLS LAST
LIMIT 10
