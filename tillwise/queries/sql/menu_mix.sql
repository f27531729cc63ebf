SELECT anchor_shopper, lower(trim(piece, ' ')) AS dish, count(*) AS servings,
       count(DISTINCT order_id) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY anchor_shopper) AS serving_share
FROM (
    SELECT order_id, unnest(string_split(menu_items, ';')) AS piece,
           EXISTS (FROM {_anchors} a WHERE a.loyalty_id = o.loyalty_id AND a.date = o.date)
               AS anchor_shopper
    FROM {_orders} o
)
WHERE dish <> ''
GROUP BY anchor_shopper, dish
