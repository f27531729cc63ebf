SELECT receipt_id, sum(l.cents) / 100 AS basket_value, sum(l.qty)::BIGINT AS item_count,
       count(*) FILTER (l.is_addon) AS addon_count,
       count(*) FILTER (l.family = 'DECOR') AS decor_count,
       count(*) FILTER (l.family = 'KITCHENWARE') AS kitchen_count,
       count(*) FILTER (l.family = 'LAMPS') AS lamp_count,
       count(DISTINCT l.family) AS family_diversity,
       a.family AS anchor_family, a.loyalty_id, a.store_id, a.ts, a.date,
       hour(a.ts)::INT AS hour_of_day, (dayofweek(a.date) + 1)::INT AS day_of_week,
       (isodow(a.date) >= 6)::INT AS is_weekend, (hour(a.ts) >= 14)::INT AS is_afternoon
FROM {_lines} l JOIN (
    FROM {_anchors}
    QUALIFY row_number() OVER (
        PARTITION BY receipt_id
        ORDER BY ts NULLS LAST, family NULLS LAST, loyalty_id NULLS LAST, store_id NULLS LAST
    ) = 1
) a USING (receipt_id)
GROUP BY receipt_id, a.family, a.loyalty_id, a.store_id, a.ts, a.date
