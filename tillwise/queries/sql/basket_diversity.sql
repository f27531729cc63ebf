SELECT family_count, count(*) AS num_baskets,
       round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct_of_baskets
FROM (SELECT count(DISTINCT family) AS family_count FROM {_lines} GROUP BY receipt_id)
WHERE family_count > 0
GROUP BY family_count
