SELECT a.family AS anchor_family, count(DISTINCT a.loyalty_id) AS customers,
       count(DISTINCT l.loyalty_id) AS returning_customers,
       returning_customers / customers AS return_rate,
       coalesce(sum(cents), 0) / 100 AS follow_up_revenue
FROM (
    SELECT loyalty_id, family, min(date) AS date
    FROM {_anchors}
    WHERE loyalty_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
) a
LEFT JOIN {_addons} l ON l.loyalty_id = a.loyalty_id AND l.date - a.date BETWEEN 1 AND 30
GROUP BY a.family
