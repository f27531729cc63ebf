WITH bought AS (SELECT DISTINCT loyalty_id, date, family FROM {_lines}),
returns AS (
    SELECT loyalty_id, a.family AS anchor_family, a.date AS anchor_date, min(b.date) AS date
    FROM (SELECT DISTINCT loyalty_id, date, family FROM {_anchors}) a
    JOIN bought b USING (loyalty_id)
    WHERE b.date > a.date
    GROUP BY 1, 2, 3
)
SELECT anchor_family, family AS next_family, count(*) AS visits,
       avg(date - anchor_date) AS avg_days_later, return_visits, count(*) / return_visits AS share
FROM (SELECT *, count(*) OVER (PARTITION BY anchor_family) AS return_visits FROM returns)
JOIN bought USING (loyalty_id, date)
WHERE anchor_family IS NOT NULL AND family IS NOT NULL
GROUP BY anchor_family, family, return_visits
