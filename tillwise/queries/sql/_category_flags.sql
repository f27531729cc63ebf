SELECT receipt_id, anchor_family,
       unnest(['CHAIRS', 'LAMPS', 'TEXTILES', 'KITCHENWARE', 'DECOR', 'STORAGE']) AS category,
       unnest(range(6)) AS place,
       unnest([has_chairs, has_lamps, has_textiles, has_kitchenware, has_decor, has_storage])
           AS flag
FROM {addon_labels}
