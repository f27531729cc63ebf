WITH periods AS (
    SELECT DISTINCT family, try_cast(start_date AS DATE) AS opens,
                    try_cast(end_date AS DATE) AS closes
    FROM campaigns
    WHERE family IS NOT NULL AND opens::VARCHAR = start_date AND closes::VARCHAR = end_date
      AND opens <= closes
),
cases AS (
    SELECT p.*, date, date >= p.opens AS during,
           NOT EXISTS (
               FROM periods o WHERE o.family = p.family AND date BETWEEN o.opens AND o.closes
           ) AS baseline,
           IF(s.family = p.family, qty, 0) AS own, IF(s.family = p.family, 0, qty) AS other
    FROM periods p
    LEFT JOIN (SELECT date, family, coalesce(sum(qty), 0) AS qty FROM {_lines} GROUP BY ALL) s
        ON date BETWEEN p.opens - 28 AND p.closes
)
SELECT family, opens AS start_date, closes AS end_date,
       count(DISTINCT date) FILTER (baseline) AS baseline_days,
       coalesce(sum(own) FILTER (during), 0)::BIGINT AS units,
       coalesce(sum(other) FILTER (during), 0) * sum(own) FILTER (baseline)
           / nullif(sum(other) FILTER (baseline), 0) AS expected_units,
       units / nullif(expected_units, 0) AS uplift
FROM cases
GROUP BY family, opens, closes
