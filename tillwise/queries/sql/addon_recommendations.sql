SELECT anchor_family,
       categories[1] AS top_1, holders[1] / receipts AS top_1_rate,
       categories[2] AS top_2, holders[2] / receipts AS top_2_rate,
       categories[3] AS top_3, holders[3] / receipts AS top_3_rate
FROM {_category_rankings}
