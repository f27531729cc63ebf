WITH scored AS (
    SELECT *, sum(flag) OVER w / count(*) OVER w AS score
    FROM {_category_flags}
    WINDOW w AS (PARTITION BY category, anchor_family)
),
ties AS (SELECT category, score, flag, count(*) AS n FROM scored GROUP BY ALL),
areas AS (
    SELECT category, sum(a.n * b.n * (1 + sign(a.score - b.score))) / sum(2 * a.n * b.n) AS auc
    FROM ties a JOIN ties b USING (category)
    WHERE a.flag > b.flag
    GROUP BY ALL
),
cuts AS (
    SELECT category, list(score ORDER BY score)[(4 * count(*) + 4) // 5] AS threshold
    FROM scored
    GROUP BY ALL
)
SELECT category, avg(flag) AS baseline_rate, auc, threshold,
       count(*) FILTER (score >= threshold) AS top_receipts,
       coalesce(avg(flag) FILTER (score >= threshold) / nullif(avg(flag), 0), 1) AS lift
FROM scored JOIN cuts USING (category) LEFT JOIN areas USING (category)
GROUP BY category, auc, threshold
