SELECT size_class, profit / 100 AS total_margin, cents / 100 AS total_revenue,
       round(1000 * profit / nullif(sum(profit) OVER (), 0)) / 10 AS pct_of_total_margin
FROM (
    SELECT size_class, sum(round(margin * 100)::BIGINT * qty) AS profit, sum(cents) AS cents
    FROM {_lines}
    GROUP BY ALL
)
