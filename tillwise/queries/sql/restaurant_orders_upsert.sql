FROM restaurant_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, basket_value DESC NULLS LAST, ts DESC NULLS LAST,
             loyalty_id DESC NULLS LAST, store_id DESC NULLS LAST, menu_items DESC NULLS LAST
) = 1
