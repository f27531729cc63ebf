WITH itemsets AS MATERIALIZED {_itemsets}
SELECT array_to_string(given.ids, ',') AS antecedent, addon_product_id, whole.baskets,
       whole.baskets / given.baskets AS confidence, confidence / addon.support AS lift
FROM (SELECT *, unnest(ids) AS addon_product_id FROM itemsets) whole
JOIN itemsets given ON given.ids = [id FOR id IN whole.ids IF id <> addon_product_id]
JOIN itemsets addon ON addon.ids = [addon_product_id]
WHERE addon_product_id IN (SELECT product_id FROM products WHERE size_class = 'SMALL')
  AND list_has_any(given.ids, (SELECT list(product_id) FROM products WHERE size_class = 'LARGE'))
  AND 10 * whole.baskets >= given.baskets
