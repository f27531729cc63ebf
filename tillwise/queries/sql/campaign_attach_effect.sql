WITH periods AS (
    SELECT family, try_cast(start_date AS DATE) AS opens, try_cast(end_date AS DATE) AS closes
    FROM campaigns
    WHERE family IS NOT NULL AND opens::VARCHAR = start_date AND closes::VARCHAR = end_date
      AND opens <= closes
),
cases AS (
    SELECT p.family, bool_or(r.date BETWEEN opens AND closes) AS promoted,
           any_value(coalesce(list_contains(r.families, p.family), false))::INT AS held
    FROM periods p
    LEFT JOIN (
        SELECT receipt_id, min(date) FILTER (is_anchor) AS date,
               list(family) FILTER (is_addon) AS families
        FROM {_lines}
        GROUP BY receipt_id
    ) r ON r.receipt_id IS NOT NULL AND r.date IS NOT NULL
    GROUP BY p.family, r.receipt_id
)
SELECT family, count(*) FILTER (promoted) AS campaign_receipts,
       count(*) FILTER (NOT promoted) AS other_receipts,
       avg(held) FILTER (promoted) AS campaign_rate, avg(held) FILTER (NOT promoted) AS other_rate,
       campaign_rate / nullif(other_rate, 0) AS rate_ratio
FROM cases
GROUP BY family
