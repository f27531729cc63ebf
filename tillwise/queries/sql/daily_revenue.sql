SELECT date, coalesce(sum(cents) FILTER (is_anchor), 0) / 100 AS anchor_revenue,
       coalesce(sum(cents) FILTER (is_addon), 0) / 100 AS addon_revenue
FROM {_lines}
GROUP BY date
