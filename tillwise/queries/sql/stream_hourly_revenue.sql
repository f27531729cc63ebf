SELECT store_id, date, hour(ts)::INT AS hour_of_day, count(*) AS line_count,
       coalesce(sum(cents) FILTER (is_anchor), 0) / 100 AS anchor_revenue,
       coalesce(sum(cents) FILTER (is_addon), 0) / 100 AS addon_revenue
FROM {_lines}
WHERE ts IS NOT NULL
GROUP BY ALL
