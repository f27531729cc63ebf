-- Each add-on product's share of all add-on units. The total reuses the shuffle of the products.
WITH sold AS (
    SELECT product_id, family AS addon_family, sum(qty) AS total_qty
    FROM {lines}
    WHERE is_addon
    GROUP BY product_id, family
)
SELECT *, try_divide(total_qty, total_qty_all) AS p_addon
FROM (SELECT *, (SELECT sum(total_qty) FROM sold) AS total_qty_all FROM sold)
