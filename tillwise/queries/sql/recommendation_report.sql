SELECT anchor_family,
       categories[1] AS top_recommendation, permille[1] / 10 AS attach_rate_pct,
       categories[2] AS second_recommendation, permille[2] / 10 AS second_rate_pct,
       categories[3] AS third_recommendation, permille[3] / 10 AS third_rate_pct,
       permille[1] / 1000 AS top_attach_rate, permille[2] / 1000 AS second_attach_rate,
       permille[3] / 1000 AS third_attach_rate
FROM (SELECT *, [round(1000 * n / receipts) FOR n IN holders] AS permille FROM {_category_rankings})
