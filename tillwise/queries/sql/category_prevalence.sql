SELECT category, 'overall' AS scope, NULL::VARCHAR AS anchor_family, count(*) AS receipts,
       sum(flag)::BIGINT AS holding_receipts, avg(flag) AS rate
FROM {_category_flags}
GROUP BY category
UNION ALL
SELECT category, 'family', anchor_family, count(*), sum(flag)::BIGINT, avg(flag)
FROM {_category_flags}
GROUP BY category, anchor_family
