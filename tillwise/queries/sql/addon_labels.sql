SELECT receipt_id, loyalty_id, anchor_family,
       ('CHAIRS' IN held)::INT AS has_chairs, ('LAMPS' IN held)::INT AS has_lamps,
       ('TEXTILES' IN held)::INT AS has_textiles, ('KITCHENWARE' IN held)::INT AS has_kitchenware,
       ('DECOR' IN held)::INT AS has_decor, ('STORAGE' IN held)::INT AS has_storage,
       home_distance_km, household_size
FROM {_first_anchors}
JOIN (SELECT receipt_id, list(coalesce(family, '')) AS held FROM {_lines} GROUP BY ALL)
    USING (receipt_id)
