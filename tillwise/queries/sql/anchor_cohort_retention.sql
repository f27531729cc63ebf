WITH members AS (
    SELECT loyalty_id, date_trunc('week', min(date))::DATE AS cohort_week
    FROM {_anchors}
    WHERE loyalty_id IS NOT NULL
    GROUP BY loyalty_id
),
weeks AS (
    SELECT cohort_week, ((date - cohort_week) // 7)::INT AS weeks_later,
           count(DISTINCT loyalty_id) AS active_customers,
           coalesce(sum(cents) FILTER (is_addon), 0) AS cents
    FROM {_lines} JOIN members USING (loyalty_id)
    WHERE date >= cohort_week
    GROUP BY ALL
)
SELECT cohort_week, weeks_later, cohort_customers, active_customers,
       active_customers / cohort_customers AS retention_rate,
       round(sum(cents) OVER (PARTITION BY cohort_week ORDER BY weeks_later) / cohort_customers)
           / 100 AS addon_revenue_per_customer
FROM weeks
JOIN (SELECT cohort_week, count(*) AS cohort_customers FROM members GROUP BY 1) USING (cohort_week)
