SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, baskets, support
FROM {_itemsets}
WHERE len(ids) > 1
