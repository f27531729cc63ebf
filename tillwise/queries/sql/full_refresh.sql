WITH receipt_lines AS {stage_receipt_lines},
products AS {stage_products},
restaurant_orders AS {stage_restaurant_orders}
SELECT m.*, anchor_customers, restaurant_customers, restaurant_value,
       coalesce(lifted, 0) AS lifted_products
FROM {gold_attach_metrics} m
LEFT JOIN {gold_restaurant_conversion} USING (date)
LEFT JOIN (SELECT anchor_family, count(*) AS lifted FROM {gold_addon_lift} GROUP BY ALL)
    USING (anchor_family)
