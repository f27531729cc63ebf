SELECT anchor_family, any_value(receipts) AS receipts,
       list(category ORDER BY holders DESC, place) AS categories,
       list(holders ORDER BY holders DESC, place) AS holders
FROM (
    SELECT anchor_family, category, place, count(*) AS receipts, sum(flag) AS holders
    FROM {_category_flags}
    WHERE anchor_family IN ('SOFAS', 'BEDS', 'WARDROBES', 'TABLES')
    GROUP BY ALL
)
GROUP BY anchor_family
