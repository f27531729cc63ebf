WITH receipts AS (
    SELECT receipt_id, min(store_id) AS store_id, min(date) FILTER (is_anchor) AS date
    FROM {_lines}
    WHERE receipt_id IS NOT NULL
    GROUP BY receipt_id
),
days AS (
    SELECT store_id, date, count(*) AS n,
           count(*) FILTER (receipt_id IN (SELECT receipt_id FROM {addons_in_window})) AS hits
    FROM receipts
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    GROUP BY store_id, date
),
compared AS (
    SELECT d.*, sum(b.n)::BIGINT AS base_n, sum(b.hits)::BIGINT AS base_hits
    FROM days d LEFT JOIN days b ON b.store_id = d.store_id AND d.date - b.date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT store_id, date, n AS anchor_receipts, hits / n AS attach_rate,
       coalesce(base_n, 0) AS baseline_receipts, base_hits / base_n AS baseline_rate,
       (attach_rate - baseline_rate) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / base_n)), 0)
           AS z_score,
       CASE WHEN z_score <= -3 THEN 'drop' WHEN z_score >= 3 THEN 'surge' END AS alert
FROM (SELECT *, (hits + base_hits) / (n + base_n) AS p FROM compared)
