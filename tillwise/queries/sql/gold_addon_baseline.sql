SELECT product_id, family AS addon_family, sum(qty)::BIGINT AS total_qty,
       any_value(everything)::BIGINT AS total_qty_all,
       total_qty / nullif(total_qty_all, 0) AS p_addon
FROM (SELECT *, sum(qty) OVER () AS everything FROM {_addons})
GROUP BY product_id, family
