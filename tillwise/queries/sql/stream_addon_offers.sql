WITH advice AS (
    SELECT anchor_family, unnest([1, 2, 3]) AS place, unnest([top_1, top_2, top_3]) AS family,
           unnest([top_1_rate, top_2_rate, top_3_rate]) AS rate
    FROM {addon_recommendations}
),
receipts AS (SELECT receipt_id, anchor_family FROM {basket_features}),
lacking AS (
    FROM receipts JOIN advice USING (anchor_family) ANTI JOIN {_lines} USING (receipt_id, family)
)
SELECT receipt_id, anchor_family, arg_min(family, place) AS offer,
       arg_min(rate, place) AS offer_rate
FROM receipts LEFT JOIN lacking USING (receipt_id, anchor_family)
GROUP BY receipt_id, anchor_family
